"""Finds stretches of text that repeat themselves, by uniting suffixes in the order of what they share.

The suffixes of a text that begin with the same words form a class.  Classes are
united from the longest shared beginning down (Kruskal's order over the suffix
array), and each keeps the positions of its suffixes in order.  When a union makes
two positions neighbours whose distance is no more than the words they share, the
text from the first on repeats with that distance as its period: a run.

A run of three periods has a seed at its very first word, and only texts in which
a sequence of 16 words occurs twice can have one of the length sought, so others
are passed over.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumkit import functions as X
from podiumkit.llm import textops

MIN_WORDS = 24
MIN_PERIODS = 3
# A run's beginning and its second period share all but one period of the run: with 24 words
# or three periods at least, that is never less than this.
MIN_SHARED = MIN_WORDS * (MIN_PERIODS - 1) // MIN_PERIODS


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order, ranking them by twice as many symbols in each turn."""
    rank, length = np.unique(symbols, return_inverse=True)[1], 1
    while length < len(symbols) and rank.max(initial=0) < len(symbols) - 1:
        following = np.zeros_like(rank)
        following[:-length] = rank[length:] + 1
        rank = np.unique(rank * (len(symbols) + 1) + following, return_inverse=True)[1]
        length *= 2
    return np.argsort(rank, kind="stable")


def shared_beginnings(symbols: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of symbols that the suffixes at ``left`` and at ``right`` have in common."""
    hashed, end = textops.span_hasher(symbols), len(symbols)
    shared = np.zeros(len(left), np.int64)
    step = 1 << max(0, end.bit_length() - 1)
    while step:
        inside = np.flatnonzero(np.maximum(left, right) + shared + step <= end)
        a, b = left[inside] + shared[inside], right[inside] + shared[inside]
        shared[inside[hashed(a, a + step) == hashed(b, b + step)]] += step
        step //= 2
    return shared


def seeds(order: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(position, next position, shared words) of suffixes that become neighbours within what they share."""
    classes: dict[int, list[int]] = {}
    places, lengths = order.tolist(), shared.tolist()
    for at in np.argsort(-shared, kind="stable").tolist():
        length = lengths[at]
        if length < MIN_SHARED:
            return
        large, small = (classes.get(p) or [p] for p in (places[at], places[at + 1]))
        if len(large) < len(small):
            large, small = small, large
        if len(large) == 1:
            classes[large[0]] = large
        for p in small:
            insort(large, p)
            classes[p] = large
        joined = set(small)
        for p in small:
            i = bisect_left(large, p)
            if i and large[i - 1] not in joined and p - large[i - 1] <= length:
                yield large[i - 1], p, length
            if i + 1 < len(large) and large[i + 1] not in joined and large[i + 1] - p <= length:
                yield p, large[i + 1], length


def runs(found: textops.Words) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text that has any: text index to (start, length, period), by start, then period."""
    starts, grams = textops.word_runs(found, MIN_SHARED)
    text = np.searchsorted(found.first, starts, "right") - 1
    keys = grams ^ textops.mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    repeated = order[1:][keys[order[1:]] == keys[order[:-1]]]
    chosen = np.unique(text[repeated])
    if not len(chosen):
        return {}
    # The chosen texts one after another, each behind a mark of its own that equals no other word.
    marks = textops.mix(np.arange(len(chosen), dtype=np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
    symbols = np.concatenate([
        part for mark, t in zip(marks, chosen) for part in ([mark], found.hashes[found.first[t] : found.first[t + 1]])
    ])
    begins = np.concatenate([[0], np.cumsum(np.diff(found.first)[chosen] + 1)])
    order = suffix_order(symbols)
    seeded = np.array(list(seeds(order, shared_beginnings(symbols, order[:-1], order[1:]))), np.int64).reshape(-1, 3)
    first, second, shared = seeded.T
    period = second - first
    whole = (shared + period >= np.maximum(MIN_WORDS, MIN_PERIODS * period)) & (symbols[first - 1] != symbols[second - 1])
    out: dict[int, list[tuple[int, int, int]]] = {}
    for at, length, step in sorted(zip(first[whole].tolist(), (shared + period)[whole].tolist(), period[whole].tolist())):
        place = int(np.searchsorted(begins, at, "right")) - 1
        out.setdefault(int(chosen[place]), []).append((at - int(begins[place]) - 1, length, step))
    return out


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in textops.chunks(batch["text"]):
            found = runs(textops.words(chunk))
            counts, texts, listed = [], [], []
            for i in range(len(chunk.bounds) - 1):
                words = chunk.data[chunk.bounds[i] : chunk.bounds[i + 1]].tobytes().split()
                counts.append(len(words))
                own = found.get(i, [])
                listed.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                if own:
                    kept = np.ones(len(words), bool)
                    for start, length, period in own:
                        kept[start + period : start + length] = False
                    words = [words[at] for at in np.flatnonzero(kept).tolist()]
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"][chunk.rows],
                "n_words": pa.array(counts, pa.int64()),
                "runs": pa.array(listed, _RUNS),
                "collapsed_text": pa.array(texts, pa.binary()).cast(pa.string()),
            })


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, runs, collapsed_text.

    Words are runs of characters other than ASCII white space.  A run is a longest
    stretch of words that repeats with its smallest period, at least three times
    and over 24 words or more; ``runs`` lists start (a word number from 0), length
    and period.  ``collapsed_text`` leaves out what follows the first period of
    each run, with one space between words.  NULL and empty texts have no runs and
    an empty ``collapsed_text``; rows that share an id, or have none, are each
    judged by themselves.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        _collapsed, "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed_text string"
    )


def strongest_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one repeated most often, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is length / period in thousandths, rounded down.  Of runs
    repeated equally often the first counts, then the one with the smaller period.
    A document without runs has NULL there.
    """
    most = F.aggregate(
        "runs",
        F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"),
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = collapse_runs(docs).select("*", most.alias("most"))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        X.int_div(1000 * F.col("most.length"), F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
