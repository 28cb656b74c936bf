"""Text quality on graded ratings by ordinal regression (cumulative link).

All grades share one weight per hashed text feature, a word or a word's last
three bytes; ordered thresholds cut the resulting scale into grades.  The
chance of each grade or better follows, and with it the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumkit.llm import textops
from podiumkit.llm.tables import small_side, stored

FEATURE_BITS = 17
# Training reads this many whole rated documents, those first in a hash order.
RATED_DOCS = 6_000


@dataclass
class Model:
    """Feature weights and the thresholds between consecutive ``grades``."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, value: np.ndarray) -> np.ndarray:
        """Chance of each grade but the lowest, or better (texts x thresholds)."""
        return 1 / (1 + np.exp(-np.clip(value[:, None] - self.thresholds, -30, 30)))


def features(chunk: textops.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, weight): hashed words and word endings; a text's weights have unit length if none repeats."""
    found = textops.words(chunk, fold_case=False)
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    tails = textops.span_hashes(textops._EXACT[chunk.data], np.maximum(found.ends - 3, found.starts), found.ends)
    half = np.uint64(65 - FEATURE_BITS)
    feature = np.concatenate([found.hashes >> half, (tails >> half) + np.uint64(1 << (FEATURE_BITS - 1))]).astype(np.int64)
    count = np.maximum(np.diff(found.first), 1)
    return np.tile(text, 2), feature, np.tile(1 / np.sqrt(2 * count[text]), 2)


def fit(rated: DataFrame, rated_docs: int = RATED_DOCS, steps: int = 150) -> Model:
    """Learns from ``doc_id``, ``text`` and ``grade``, any whole numbers; rows with a NULL are ignored.

    Reads at most ``rated_docs`` whole documents.  Without two grades there is
    nothing to tell apart, and every text is expected to have the one grade.
    """
    rows = rated.filter("doc_id IS NOT NULL AND text IS NOT NULL AND grade IS NOT NULL")
    chosen = stored(rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rated_docs), "quality-sample")
    sample = rows.join(small_side(chosen), "doc_id", "left_semi").select("text", F.col("grade").cast("int").alias("grade")).toArrow().combine_chunks()
    grades, level = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(1 << FEATURE_BITS)
    if len(grades) < 2:
        return Model(grades if len(grades) else np.zeros(1, np.int32), weights, np.empty(0))
    parts, low = [], 0
    for piece in sample["text"].chunks:
        for chunk in textops.chunks(piece):
            text, feature, value = features(chunk)
            keys, back = np.unique(text * (1 << FEATURE_BITS) + feature, return_inverse=True)
            parts.append((low + (keys >> FEATURE_BITS), keys & ((1 << FEATURE_BITS) - 1), np.bincount(back, value)))
            low += len(chunk.bounds) - 1
    text, feature, value = (np.concatenate(column) for column in zip(*parts))
    reached = level[:, None] > np.arange(len(grades) - 1)
    rate = reached.mean(axis=0)
    thresholds = np.log((1 - rate) / rate)
    model = Model(grades, weights, thresholds)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, thresholds)]
    for step in range(1, steps + 1):
        error = model.chances(np.bincount(text, value * weights[feature], len(level))) - reached
        slope = np.bincount(feature, value * error.sum(axis=1)[text], len(weights)) / len(level) + 1e-6 * weights
        for p, g, m in zip((weights, thresholds), (slope, -error.mean(axis=0)), moments):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.99 * m[1] + 0.01 * g * g
            p -= 0.1 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
        thresholds.sort()
    return model


def grade(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``at_least``, the chance of every grade above the lowest, or better.

    Whole texts count.  NULL and empty texts are graded as texts without any
    known feature.  Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("expected_grade", "at_least")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [*docs.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for chunk in textops.chunks(batch["_text"]):
                text, feature, value = features(chunk)
                chances = model.chances(np.bincount(text, value * model.weights[feature], len(chunk.bounds) - 1))
                expected = model.grades[0] + chances @ np.diff(model.grades)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[n][chunk.rows] for n in names), pa.array(expected), pa.array(chances.tolist(), pa.list_(pa.float64()))],
                    names=[*names, "expected_grade", "at_least"],
                )

    shape = docs.select("*", F.lit(0.0).alias("expected_grade"), F.array(F.lit(0.0)).alias("at_least")).schema
    return docs.withColumn("_text", F.col("text").cast("string")).mapInArrow(run, shape)
