"""Removes passages that an earlier document already holds, by suffix trees over parts of the text.

A passage of 50 words or more that occurs in several places is an internal node
at depth 50 or below in the tree of all word suffixes.  That tree is never built
as a whole but in groups of suffixes that each fit into a task's memory:

* A suffix belongs to the group of its prefix: the smallest-hashed sequence of
  eight words among its first 50.  Equal passages thus fall under one prefix,
  and consecutive suffixes mostly share theirs, so they travel as one stretch of
  words.  Prefixes seen in one document only are cut off.
* Stretches that several documents hold word for word are kept once, for the
  smallest document.  A passage copied everywhere costs one short row per copy.
* Where a prefix still has too many words for one task, it is replaced by longer
  ones, which split its group.  A prefix of 50 words is a node by itself, and its
  smallest document is found by an ordinary aggregation, however many share it.
* Every other group becomes a subtree, built as a suffix array with the lengths
  of common prefixes.  Its deep nodes are the repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumkit.llm import textops
from podiumkit.llm.tables import documents, small_side, stored

RUN_WORDS = 50
# A group's prefix grows through these lengths until the group fits into a task.
PREFIX_WORDS = (8, 20, 35, RUN_WORDS)
# Words of one subtree; building it takes about 150 bytes a word.
GROUP_WORDS = 1_000_000

KEY = ["doc_id", "text_key"]
STRETCH = "doc_id bigint, text_key bigint, root bigint, prefix bigint, start bigint, words array<bigint>"
SPAN = "doc_id bigint, text_key bigint, start bigint, end bigint"


def _runs(found: textops.Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start word, prefix) of every run of RUN_WORDS words within a text, for prefixes of ``length`` words."""
    starts = textops.word_runs(found, RUN_WORDS)[0]
    at, hashes = textops.word_runs(found, length)
    lowest = np.full(len(found.hashes) + 1, np.uint64(2**64 - 1))
    lowest[at] = hashes
    left, reach = RUN_WORDS - length + 1, 1
    while 2 * reach <= left:
        lowest[:-reach] = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    prefixes = np.minimum(lowest[starts], lowest[starts + left - reach])
    return np.searchsorted(found.first, starts, "right") - 1, starts, prefixes


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _word_lists(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """The words of each span as a list; spans may overlap."""
    offsets = np.append(0, np.cumsum(ends - starts))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[places].view(np.int64)))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in textops.chunks(batch["text"]):
            text, _, prefixes = _runs(textops.words(chunk), PREFIX_WORDS[0])
            new = _changes(text, prefixes)
            rows = pa.array(text[new])
            yield pa.RecordBatch.from_pydict(
                {name: batch[name][chunk.rows].take(rows) for name in KEY}
                | {"prefix": pa.array(prefixes[new].view(np.int64))}
            )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The consecutive runs of each text that share one of its listed prefixes, with all their words."""
    for batch in batches:
        for chunk in textops.chunks(batch["text"]):
            found = textops.words(chunk)
            text, starts, prefixes = _runs(found, PREFIX_WORDS[0])
            lists = batch["prefixes"][chunk.rows]
            sizes = np.diff(lists.offsets.to_numpy())
            salt = textops.mix(np.arange(len(sizes), dtype=np.uint64))
            wanted = lists.flatten().to_numpy().view(np.uint64) ^ np.repeat(salt, sizes)
            keep = np.isin(prefixes ^ salt[text], wanted)
            text, starts, prefixes = text[keep], starts[keep], prefixes[keep]
            new = _changes(text, prefixes, starts - np.arange(len(starts)))
            ends = starts[np.append(new[1:], len(starts)) - 1] + RUN_WORDS if len(new) else new
            rows = pa.array(text[new])
            yield pa.RecordBatch.from_pydict(
                {name: batch[name][chunk.rows].take(rows) for name in KEY}
                | {
                    "prefix": pa.array(prefixes[new].view(np.int64)),
                    "stretch": pa.array(textops.span_hashes(found.hashes, starts[new], ends).view(np.int64)),
                    "start": pa.array(starts[new] - found.first[text[new]], pa.int64()),
                    "words": _word_lists(found.hashes, starts[new], ends),
                }
            )


def _grown(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Splits stretches by prefixes of ``length`` words; those of RUN_WORDS say all, so their words are left out."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first = _flat(batch["words"])
            text, starts, prefixes = _runs(textops.Words(first[:0], first[:0], hashes, first), length)
            new = _changes(text, prefixes, starts - np.arange(len(starts)))
            if length == RUN_WORDS:
                new = np.arange(len(starts))
            ends = starts[np.append(new[1:], len(starts)) - 1] + RUN_WORDS if len(new) else new
            rows = pa.array(text[new])
            yield pa.RecordBatch.from_pydict({
                **{name: batch[name].take(rows) for name in [*KEY, "root"]},
                "prefix": pa.array(prefixes[new].view(np.int64)),
                "start": pa.array(batch["start"].to_numpy()[text[new]] + starts[new] - first[text[new]], pa.int64()),
                "words": pa.nulls(len(new), pa.list_(pa.int64())) if length == RUN_WORDS
                else _word_lists(hashes, starts[new], ends),
            })

    return split


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All items of a list column and where each list starts in them (one more than there are lists)."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy().view(np.uint64), offsets - offsets[0]


def deep_repeats(words: np.ndarray, first: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of the repeats in some texts whose words a text of a smaller document also has.

    ``first[i]:first[i + 1]`` are the words of text i, ``docs[i]`` is its
    document.  The suffixes are sorted by doubling; neighbours then form the
    suffix tree through the number of words they have in common.  A topmost node
    at depth RUN_WORDS or below is a repeat as long as the node is deep.  Repeats
    that start one word apart are joined, so none can be extended to the left.
    """
    count = len(words)
    text = np.repeat(np.arange(len(docs)), np.diff(first))
    left = first[text + 1] - np.arange(count)
    ranks = [np.unique(words, return_inverse=True)[1] + 1]
    while 1 << len(ranks) - 1 < RUN_WORDS:
        reach = 1 << len(ranks) - 1
        after = np.zeros(count, np.int64)
        inside = np.flatnonzero(left > reach)
        after[inside] = ranks[-1][inside + reach]
        ranks.append(np.unique(ranks[-1] * (count + 1) + after, return_inverse=True)[1] + 1)
    suffixes = np.flatnonzero(left >= RUN_WORDS)
    if not len(suffixes):
        return suffixes, suffixes, suffixes
    suffixes = suffixes[np.argsort(ranks[-1][suffixes], kind="stable")]
    one, other = suffixes[:-1], suffixes[1:]
    most, common = np.minimum(left[one], left[other]), np.zeros(len(one), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        open_ = np.flatnonzero(common < most)
        same = ranks[level][one[open_] + common[open_]] == ranks[level][other[open_] + common[open_]]
        common[open_[same]] += 1 << level
    common = np.minimum(common, most)

    nodes = np.append(0, np.flatnonzero(common < RUN_WORDS) + 1)
    sizes = np.diff(np.append(nodes, len(suffixes)))
    depth = np.minimum.reduceat(np.append(np.where(common < RUN_WORDS, count, common), count), nodes)
    owner = docs[text[suffixes]]
    later = owner > np.repeat(np.minimum.reduceat(owner, nodes), sizes)
    starts, ends = suffixes[later], (suffixes + np.repeat(depth, sizes))[later]
    if not len(starts):
        return starts, starts, starts
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    new = _changes(text[starts], starts - np.arange(len(starts)))
    found = text[starts[new]]
    return found, starts[new] - first[found], np.maximum.reduceat(ends, new) - first[found]


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats in stretches that arrive sorted by prefix; small groups share a tree of about GROUP_WORDS words."""

    def repeats(part: pa.RecordBatch) -> pa.RecordBatch:
        words, first = _flat(part["words"])
        text, starts, ends = deep_repeats(words, first, part["doc_id"].to_numpy())
        at = part["start"].to_numpy()[text]
        return pa.RecordBatch.from_pydict(
            {name: part[name].take(pa.array(text)) for name in KEY}
            | {"start": pa.array(at + starts, pa.int64()), "end": pa.array(at + ends, pa.int64())}
        )

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += len(batch["words"].flatten())
        if size >= GROUP_WORDS:
            part = pa.concat_batches(held)
            whole = int(np.searchsorted(part["prefix"].to_numpy(), part["prefix"][-1].as_py()))
            if whole:
                yield repeats(part[:whole])
            held = [part[whole:]]
            size = len(held[0]["words"].flatten())
    if held:
        yield repeats(pa.concat_batches(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["repeats"].to_pylist()):
            words = (text.as_buffer() or b"") if text.is_valid else b""
            words = bytes(words).split()
            count = len(words)
            merged: list[dict] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            for span in reversed(merged):
                del words[span["start"] : span["end"]]
            rows.append((count, count - len(words), merged, b" ".join(words)))
        count, removed, spans, kept = zip(*rows) if rows else ((), (), (), ())
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"],
            "n_words": pa.array(count, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "repeats": pa.array(spans, spans_type),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
        })


def remove_repeated_passages(docs: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, repeats, kept_text.

    Words are runs of characters other than ASCII white space, as they are.
    ``repeats`` lists the maximal removed spans as word positions (end
    excluded): all words covered by a run of 50 words that also occurs in a
    document with a smaller doc_id.  All runs are judged on the input, so a
    passage stays in the first document that has it.  Repeats within one
    document stay, and so do rows that share a doc_id.  A NULL or empty text has
    no words and an empty ``kept_text``; a row with a NULL id loses nothing and
    takes nothing from others.  Groups of suffixes with more than
    ``group_words`` words are split; the result does not depend on it.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    prefixes = stored(
        keyed.filter("doc_id IS NOT NULL").mapInArrow(_prefixes, "doc_id bigint, text_key bigint, prefix bigint"),
        "repeat-prefixes",
    )
    several = prefixes.groupBy("prefix").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b")
    marks = stored(
        prefixes.join(several.select("prefix"), "prefix").groupBy(*KEY).agg(F.collect_set("prefix").alias("prefixes")),
        "repeat-marks",
    )
    marked = small_side(marks.select(*KEY))
    stretches = stored(
        keyed.join(marked, KEY, "left_semi").join(marks, KEY).mapInArrow(
            _stretches,
            "doc_id bigint, text_key bigint, prefix bigint, stretch bigint, start bigint, words array<bigint>",
        ),
        "repeat-stretches",
    )
    spans = stored(_repeated_spans(stretches, group_words), "repeat-spans")
    changed = small_side(spans.select(*KEY))
    shape = "doc_id bigint, n_words bigint, n_removed bigint, repeats array<struct<start:bigint,end:bigint>>, kept_text string"
    whole = keyed.join(changed, KEY, "left_anti").withColumn(
        "repeats", F.lit(None).cast("array<struct<start:bigint,end:bigint>>")
    )
    part = keyed.join(changed, KEY, "left_semi").join(spans, KEY).select(*whole.columns)
    return whole.unionByName(part).mapInArrow(_cut, shape)


def _repeated_spans(stretches: DataFrame, group_words: int) -> DataFrame:
    """Spans of words to remove, gathered per document."""
    at = ["prefix", "stretch"]
    first = stored(stretches.groupBy(*at).agg(F.min("doc_id").alias("first")), "repeat-first")
    placed = stretches.select(*KEY, *at, "start", F.size("words").alias("size")).join(first, at)
    spans = placed.filter("doc_id > first").select(*KEY, "start", (F.col("start") + F.col("size")).alias("end"))

    shared = first.groupBy("prefix").agg(F.min("first").alias("low"), F.max("first").alias("high")).filter("low < high")
    forked = small_side(stored(first.join(shared.select("prefix"), "prefix"), "repeat-forks"))
    group = stored(
        stretches.join(forked, at).filter("doc_id = first").select(*KEY, F.col("prefix").alias("root"), "prefix", "start", "words"),
        "repeat-groups",
    )
    for length in PREFIX_WORDS[1:]:
        large = stored(
            group.groupBy("prefix").agg(F.sum(F.size("words")).alias("size")).filter(F.col("size") > group_words).select("prefix"),
            "repeat-large-groups",
        )
        fitting = group.join(small_side(large), "prefix", "left_anti").select(*group.columns)
        spans = spans.unionByName(fitting.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(_subtrees, SPAN))
        if large.isEmpty():
            break
        group = stored(
            group.join(small_side(large), "prefix", "left_semi").select(*group.columns).mapInArrow(_grown(length), STRETCH),
            "repeat-groups",
        )
    else:
        node = ["root", "prefix"]
        low = group.groupBy(*node).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
        spans = spans.unionByName(
            group.join(low, node).filter("doc_id > low").select(*KEY, "start", (F.col("start") + RUN_WORDS).alias("end"))
        )
    return spans.groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("repeats"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and the digest of what is left of every document of a data folder."""
    cut = remove_repeated_passages(documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
