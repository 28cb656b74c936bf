"""Language of a text: known words first, then shorter and shorter character sequences.

Training counts words and character n-grams per language.  A word seen in
training scores by its log frequency in each language.  An unseen word backs
off to its n-grams: the longest length of which any is known decides, by their
mean log frequency.  A text takes the language with the highest sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumkit.llm import textops
from podiumkit.llm.tables import documents, small_side, stored

# Training reads this many whole documents per language, those first in a hash order.
DOCS_PER_LANGUAGE = 2_500
# Words and n-grams kept in the model, the most frequent ones.
MODEL_ENTRIES = 400_000
NGRAMS = (4, 3, 2, 1)
# Text whose n-grams are in memory at once; they take some 300 bytes for each of its bytes.
CHUNK_BYTES = 1 << 18
UNKNOWN = "und"

_SEPARATOR = np.ones(256, bool)
_SEPARATOR[ord("a") : ord("z") + 1] = False
_SEPARATOR[0x80:] = False


@dataclass
class Model:
    """Log frequencies: ``table[i]`` belongs to ``keys[i]``, one column per language."""

    languages: list[str]
    keys: np.ndarray
    table: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(whether known, row in the table) of each key."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, at


def _letters_only(chunk: textops.Chunk) -> textops.Chunk:
    """The chunk with everything but letters as white space (texts are lower-cased before)."""
    data = chunk.data.copy()
    data[_SEPARATOR[data]] = 0x20
    return chunk._replace(data=data)


def _ngrams(chunk: textops.Chunk, starts: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(word index, key) of every n-gram of characters in the given words."""
    first = np.flatnonzero((chunk.data & 0xC0) != 0x80)
    bounds = np.append(first, len(chunk.data))
    low, high = np.searchsorted(first, starts), np.searchsorted(first, ends)
    counts = np.maximum(high - low - n + 1, 0)
    word = np.repeat(np.arange(len(starts)), counts)
    at = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts) + low[word]
    keys = textops.span_hashes(textops._EXACT[chunk.data], bounds[at], bounds[at + n])
    return word, textops.mix(keys + np.uint64(n))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in textops.chunks(batch["text"], CHUNK_BYTES):
            chunk = _letters_only(chunk)
            found = textops.words(chunk)
            text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
            parts = [(0, text, found.hashes)]
            for n in NGRAMS:
                word, keys = _ngrams(chunk, found.starts, found.ends, n)
                parts.append((n, text[word], keys))
            names = batch["lang"][chunk.rows].dictionary_encode()
            codes = names.indices.to_numpy()
            for n, text_of, keys in parts:
                order = np.lexsort((keys, codes[text_of]))
                code, keys = codes[text_of][order], keys[order]
                new = np.ones(len(keys), bool)
                new[1:] = (code[1:] != code[:-1]) | (keys[1:] != keys[:-1])
                at = np.flatnonzero(new)
                yield pa.RecordBatch.from_pydict({
                    "lang": names.dictionary.take(pa.array(code[at])),
                    "length": pa.array(np.full(len(at), n, np.int32)),
                    "key": pa.array(keys[at].view(np.int64)),
                    "n": pa.array(np.diff(np.append(at, len(keys))), pa.int64()),
                })


def fit(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, entries: int = MODEL_ENTRIES) -> Model:
    """Learns from ``text`` and ``lang``, reading about ``docs_per_language`` whole texts of each language, or all.

    A hash of ``doc_id`` chooses them, as large a share of each language as gives that number.
    """
    rows = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang")
    sizes = small_side(stored(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("size")), "language-sizes"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = stored(
        rows.join(sizes, "lang").filter(place * F.col("size") < docs_per_language).select("doc_id").distinct(), "language-sample"
    )
    sample = docs.join(small_side(chosen), "doc_id", "left_semi").select("lang", F.lower("text").alias("text"))
    counted = stored(
        sample.mapInArrow(_counts, "lang string, length int, key bigint, n bigint").groupBy("lang", "length", "key").agg(F.sum("n").alias("n")),
        "language-counts",
    )
    totals = {(r.lang, r.length): r.n for r in counted.groupBy("lang", "length").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({lang for lang, _ in totals})
    top = (
        counted.groupBy("key").agg(
            F.first("length").alias("length"), F.sum("n").alias("total"),
            *[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)],
        )
        .filter("total > 1").orderBy(F.desc("total"), "key").limit(entries).toArrow()
    )
    keys = top["key"].to_numpy().view(np.uint64)
    length = top["length"].to_numpy()
    table = np.zeros((len(keys), len(languages)), np.float32)
    for i, lang in enumerate(languages):
        total = np.array([totals.get((lang, n), 0) for n in range(max(NGRAMS) + 1)], float)
        table[:, i] = np.log((top[f"n{i}"].to_numpy() + 0.1) / (total[length] + 0.1))
    order = np.argsort(keys)
    return Model(languages, keys[order], table[order])


def _text_scores(model: Model, chunk: textops.Chunk) -> np.ndarray:
    """Log likelihood of each text of a chunk (rows) in each language (columns)."""
    chunk = _letters_only(chunk)
    found = textops.words(chunk)
    _, at, back = np.unique(found.hashes, return_index=True, return_inverse=True)
    scores = np.zeros((len(at), len(model.languages)), np.float32)
    known, row = model.find(found.hashes[at])
    scores[known] = model.table[row[known]]
    unseen = np.flatnonzero(~known)
    for n in NGRAMS:
        if not len(unseen):
            break
        word, keys = _ngrams(chunk, found.starts[at[unseen]], found.ends[at[unseen]], n)
        hit, row = model.find(keys)
        word, row = word[hit], row[hit]
        counts = np.bincount(word, minlength=len(unseen))
        some = counts > 0
        for i in range(len(model.languages)):
            sums = np.bincount(word, model.table[row, i], len(unseen))
            scores[unseen[some], i] = sums[some] / counts[some]
        unseen = unseen[~some]
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    return np.stack(
        [np.bincount(text, scores[back, i], len(found.first) - 1) for i in range(len(model.languages))], axis=1
    )


def identify(docs: DataFrame, model: Model, text: Column | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1, the language's share of the likelihood).

    Only the text decides.  A NULL text or one without a letter is ``und`` with
    score 0, and so is every text if the model has no language.  Ties go to the
    language first in the alphabet.  Columns of ``docs`` with these names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for column in texts:
            predicted, share = [], []
            for chunk in textops.chunks(column, CHUNK_BYTES):
                if not model.languages:
                    predicted += [UNKNOWN] * (len(chunk.bounds) - 1)
                    share += [0.0] * (len(chunk.bounds) - 1)
                    continue
                sums = _text_scores(model, chunk)
                predicted += [model.languages[i] for i in sums.argmax(axis=1)]
                share += (1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)).tolist()
            yield pa.StructArray.from_arrays(
                [pa.array(predicted, pa.string()), pa.array([float(s) for s in share], pa.float64())], names=["lang_pred", "score"]
            )

    # Only the lower-cased text goes to Python.  Called non-deterministic, a text is judged once however often its result is used.
    judged = F.arrow_udf(judge, "lang_pred string, score double").asNondeterministic()
    lower = F.lower(F.col("text").cast("string") if text is None else text)
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = F.when(F.coalesce(lower.rlike(r"\p{L}"), F.lit(False)), judged(lower)).otherwise(nothing)
    return (
        docs.drop("lang_pred", "score").withColumn("_found", found)
        .select("*", "_found.lang_pred", "_found.score").drop("_found")
    )


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out fold: CRC-32 of its id as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def documents_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document of a data folder, learnt from three quarters of them."""
    docs = documents(spark, data_dir)
    model = fit(docs.filter(~held_out(4, 2)))
    texts = docs.select("doc_id", "text", held_out(4, 2).alias("held_out"))
    return identify(texts, model).select("doc_id", "held_out", "lang_pred", "score")
