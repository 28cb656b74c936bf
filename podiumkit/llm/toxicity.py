"""Toxicity by a subsequence string kernel and a support vector machine with Nyström landmarks.

The kernel of two strings counts the four-character subsequences that they
share, each weighted by 0.7 to the power of the distance it spans, so an insult
still matches with characters inserted or left out.  The machine is trained on
words of labelled documents: positives are words whose presence goes with the
label, negatives words of clean documents, with the worst false alarms added
after each pass, each at the place in its word that raised it.  Its kernel map is approximated by landmarks chosen among
them (Nyström).

Because the kernel is an inner product over subsequences, the trained machine
folds into one weight per subsequence; a text is then scored in one pass over
its characters, whatever the number of landmarks, as its most toxic stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumkit.llm import textops
from podiumkit.llm.language_id import held_out
from podiumkit.llm.tables import documents, small_side, stored
from podiumkit.sources.files import read_parquet, table_path

# Training reads this many whole labelled documents of each class, those first in a hash order.
DOCS_PER_CLASS = 3_000
LANDMARKS = 192
DECAY = 0.7
REACH = 5
# Characters of a stretch from which subsequences may start.
STRETCH = 10
CLASSES = 64
EDGE = CLASSES - 1
TABLE_BITS = 20
THRESHOLD = 0.7

Stretch = tuple[str, int]

_GAPS = [(a, b, c) for c in range(3, REACH + 1) for b in range(2, c) for a in range(1, b)]


@dataclass
class Model:
    """A weight per subsequence, the machine's offset, and the slope and offset of its probability."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float


def characters(chunk: textops.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(class of each character, first character of each word and the end, text of each word).

    Words are laid out one after another with an edge character on both sides.
    Class 0, anything but a letter, matches nothing and only widens gaps.  Single
    characters in a row count as one word, since an insult may be spelt out.
    """
    found = textops.words(chunk)
    first = np.flatnonzero((chunk.data & 0xC0) != 0x80)
    code = np.frombuffer(chunk.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.int32)
    plain = (code >= ord("a")) & (code <= ord("z"))
    accented = (code >= 0xDF) & (code != 0xF7) & ((code < 0x2000) | (code > 0x2BFF))
    classes = np.where(plain, code - ord("a") + 1, np.where(accented, 27 + code % 36, 0))
    low, high = np.searchsorted(first, found.starts), np.searchsorted(first, found.ends)
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    single = high - low == 1
    fresh = np.ones(len(low), bool)
    fresh[1:] = ~(single[1:] & single[:-1] & (text[1:] == text[:-1]))
    lengths = high - low
    word = np.repeat(np.cumsum(fresh) - 1, lengths)
    order = np.arange(len(word))
    laid = np.full(len(word) + 2 * int(fresh.sum()), EDGE, np.int32)
    laid[order + 2 * word + 1] = classes[order - np.repeat(np.cumsum(lengths) - lengths - low, lengths)]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=int(fresh.sum())) + 2)])
    return laid, bounds, text[fresh]


def subsequences(laid: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(start, entry, weight) of the four-character subsequences within words, one item per gap pattern."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(laid))
    for a, b, c in _GAPS:
        n = len(laid) - c
        if n <= 0:
            return
        w, x, y, z = laid[:n], laid[a : a + n], laid[b : b + n], laid[c:]
        start = np.flatnonzero((left[:n] > c) & (w > 0) & (x > 0) & (y > 0) & (z > 0))
        code = ((w[start] * CLASSES + x[start]) * CLASSES + y[start]) * CLASSES + z[start]
        yield start, (code.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS), DECAY**c


def stretch_scores(weights: np.ndarray, laid: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the subsequences that start in the stretch from each character on."""
    own = np.zeros(len(laid))
    for start, entry, weight in subsequences(laid, bounds):
        own[start] += weight * weights[entry]
    sums = np.concatenate([[0.0], np.cumsum(own)])
    at = np.arange(len(laid))
    return sums[np.minimum(at + STRETCH, np.repeat(bounds[1:], np.diff(bounds)))] - sums[at]


def text_scores(model: Model, chunk: textops.Chunk) -> np.ndarray:
    """The machine's value for the most toxic stretch of each text; texts without words get its offset."""
    best = np.full(len(chunk.bounds) - 1, model.offset)
    laid, bounds, text = characters(chunk)
    if len(laid):
        most = np.maximum.reduceat(stretch_scores(model.weights, laid, bounds), bounds[:-1])
        np.maximum.at(best, text, most + model.offset)
    return best


def _worst_stretches(weights: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(value, place in the word) of each word's most toxic stretch."""
    values, places = [np.empty(0)], [np.empty(0, int)]
    for chunk in textops.chunks(pa.array(words, pa.string())):
        laid, bounds, _ = characters(chunk)
        scores, size = stretch_scores(weights, laid, bounds), np.diff(bounds)
        values.append(np.maximum.reduceat(scores, bounds[:-1]))
        top = np.flatnonzero(scores == np.repeat(values[-1], size))
        _, first = np.unique(np.repeat(np.arange(len(size)), size)[top], return_index=True)
        places.append(top[first] - bounds[:-1])
    return np.concatenate(values), np.concatenate(places)


def _features(stretches: list[Stretch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse kernel features of stretches, each a word and a place in it: (stretch index, entry, value)."""
    chunk = next(textops.chunks(pa.array([word for word, _ in stretches]), 1 << 40))
    laid, bounds, text = characters(chunk)
    index = text[np.repeat(np.arange(len(text)), np.diff(bounds))]
    place = np.arange(len(laid)) - np.repeat(bounds[:-1], np.diff(bounds)) - np.array([at for _, at in stretches])[index]
    inside = (place >= 0) & (place < STRETCH)
    found = []
    for start, entry, weight in subsequences(laid, bounds):
        start, entry = start[inside[start]], entry[inside[start]]
        found.append((index[start], entry, np.full(len(start), weight)))
    return tuple(np.concatenate(column) for column in zip(*found))


def _kernel(words: list[Stretch], entries: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel of each stretch with each landmark, given the landmarks' features over ``entries``."""
    out = np.zeros((len(words), landmarks.shape[1]))
    for low in range(0, len(words), 1000):
        part = words[low : low + 1000]
        row, entry, value = _features(part)
        at = np.minimum(np.searchsorted(entries, entry), len(entries) - 1)
        known = entries[at] == entry
        dense = np.bincount(row[known] * len(entries) + at[known], value[known], len(part) * len(entries))
        out[low : low + 1000] = dense.reshape(len(part), -1).astype(np.float32) @ landmarks
    return out


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss (the last one is its offset)."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    weights = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    active = np.ones(len(y), bool)
    for _ in range(rounds):
        a, c = x[active], cost[active]
        weights = np.linalg.solve(ridge + (a * c[:, None]).T @ a, (a * c[:, None]).T @ y[active])
        now = y * (x @ weights) < 1
        if (now == active).all():
            break
        active = now
    return weights


def _train(positive: dict[Stretch, int], negative: list[Stretch]) -> tuple[np.ndarray, float]:
    """One weight per subsequence and the offset, from Nyström landmarks of both kinds.

    ``positive`` holds each stretch's number of toxic documents, its weight.
    """
    rng = np.random.default_rng(0)
    half = LANDMARKS // 2
    marks = [*list(positive)[:half], *(negative[i] for i in rng.permutation(len(negative))[:half])]
    row, entry, value = _features(marks)
    entries, at = np.unique(entry, return_inverse=True)
    landmarks = np.bincount(at * len(marks) + row, value, len(entries) * len(marks)).reshape(-1, len(marks)).astype(np.float32)
    values, vectors = np.linalg.eigh(landmarks.T.astype(float) @ landmarks)
    keep = values > 1e-4 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    words = [*positive, *negative]
    y = np.where(np.arange(len(words)) < len(positive), 1.0, -1.0)
    support = np.array([*positive.values()], float)
    cost = np.concatenate([2000 * support / support.sum(), np.full(len(negative), 2000 / max(len(negative), 1))])
    found = _machine(_kernel(words, entries, landmarks) @ root, y, cost)
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    weights[entries] = landmarks @ (root @ found[:-1])
    return weights, float(found[-1])


def _probability(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through labelled values (Platt scaling)."""
    yes, no = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0, (yes + 1) / (yes + 2), 1 / (no + 2))
    x = np.stack([values, np.ones(len(values))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - target) + 1e-3 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
    return float(w[0]), float(w[1])


def fit(labelled: DataFrame, docs_per_class: int = DOCS_PER_CLASS, passes: int = 4) -> Model:
    """Learns from ``doc_id``, ``text`` and ``toxic`` (1 or 0; other rows are ignored).

    Reads at most ``docs_per_class`` whole documents of each class.  With only
    one class, every text gets the share of that class as its score.
    """
    sample = []
    rows = labelled.filter("text IS NOT NULL AND toxic IN (0, 1)")
    for label in (0, 1):
        chosen = rows.filter(F.col("toxic") == label).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(docs_per_class)
        words = F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))
        part = rows.join(small_side(stored(chosen, "toxicity-sample")), "doc_id", "left_semi").select(words.alias("words"))
        sample.append(part.toArrow()["words"].to_pylist())
    clean, toxic = ([[w.strip(".,;:!?%&$#*|()\"'") for w in doc] for doc in docs] for docs in sample)
    if not clean or not toxic:
        return Model(np.zeros(1 << TABLE_BITS, np.float32), 0.0, 0.0, 4.0 if toxic else -4.0)
    held: dict[str, list[int]] = {}
    for label, docs in enumerate((clean, toxic)):
        for doc in docs:
            for word in set(doc):
                if len(word) > 2:
                    held.setdefault(word, [0, 0])[label] += 1
    share = len(toxic) / (len(clean) + len(toxic))
    evidence = {w: b * np.log((b + 0.5) / (a + b + 1) / share) for w, (a, b) in held.items() if b > 2 and b > 20 * a}
    ranked = sorted(evidence, key=lambda w: (-evidence[w], w))
    sure = [w for w in ranked if share ** held[w][1] * len(held) < 0.5] or ranked[:10]
    positive = {(w, 0): held[w][1] for w in sure or sorted(w for w, (a, _) in held.items() if not a)[:10]}
    frequent = sorted((w for w, (a, _) in held.items() if a), key=lambda w: (-held[w][0], w))
    rng = np.random.default_rng(0)
    others = 2000 + rng.permutation(max(0, len(frequent) - 2000))[:6000]
    negative = [(w, 0) for w in [*frequent[:2000], *(frequent[i] for i in others)]]
    for turn in range(passes):
        weights, offset = _train(positive, negative)
        if turn < passes - 1 and frequent:
            alarm, place = _worst_stretches(weights, frequent)
            worst = np.argsort(-alarm, kind="stable")[:3000]
            negative = [*dict.fromkeys([(frequent[i], int(place[i])) for i in worst if alarm[i] + offset > -0.5] + negative)]
    model = Model(weights, offset, 1.0, 0.0)
    texts = pa.array([" ".join(doc) for doc in clean + toxic])
    values = np.concatenate([text_scores(model, chunk) for chunk in textops.chunks(texts)])
    labels = np.repeat([0.0, 1.0], [len(clean), len(toxic)])
    model.slope, model.shift = _probability(values, labels)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on).

    Whole texts are scored, case does not matter.  NULL and empty texts, and
    those without three letters in a word, get the score of a text that has
    nothing toxic in it.  Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [*docs.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            values = np.concatenate([text_scores(model, c) for c in textops.chunks(batch["_lower"])] or [np.empty(0)])
            scores = 1 / (1 + np.exp(-np.clip(model.slope * values + model.shift, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                names=[*names, "score", "predicted"],
            )

    shape = docs.select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema
    return docs.withColumn("_lower", F.lower(F.col("text").cast("string"))).mapInArrow(run, shape)


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of a data folder, learnt from two thirds of the labels."""
    docs = documents(spark, data_dir)
    labels = read_parquet(spark, table_path(data_dir, "labels")).select("doc_id", "toxic")
    model = fit(docs.select("doc_id", "text").join(labels.filter(~held_out(3, 1)), "doc_id"))
    texts = docs.select("doc_id", "text", held_out(3, 1).alias("held_out"))
    return score(texts, model).select("doc_id", "held_out", "score", "predicted")
