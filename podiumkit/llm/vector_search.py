"""Exact search for the vectors with the largest inner product, by histogram selection.

Vectors are rounded down to whole numbers, so scores are exact.  Queries and
candidates are packed into blocks, and a block pair is scored as one matrix
product.  Scores are never kept: a pass over all of them counts, per query, how
many fall into each bin of a score range.  The counts of all tasks together show
which bin holds the query's k-th best score, and the next pass divides that bin
again, until bins are one score wide.  A last pass returns what reaches the k-th
best score, and equal scores go to the smaller id.

A block pair sends on only the highest bins that hold k scores, and at most k of
the candidates that tie for the last place, since no others can matter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumkit.llm.tables import stored
from podiumkit.sources.files import read_parquet, table_path

BLOCK_ROWS = 1024
# Numbers in a block at most, so that a block of long vectors has fewer rows.
BLOCK_CELLS = 1 << 20
BINS = 1024
# Queries are sent to every executor up to this size; beyond it, blocks meet by a shuffle.
BROADCAST_BYTES = 128 << 20
# Larger scores count as this one, so that differences of scores stay within 64 bits.
LARGEST_SCORE = 2**62

_BLOCK = "ids array<bigint>, vectors binary, largest double"


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(sizes), int(sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.diff(batch["vector"].offsets.to_numpy())
        step = max(1, min(BLOCK_ROWS, BLOCK_CELLS // max(1, int(sizes.max(initial=0)))))
        for low in range(0, batch.num_rows, step):
            part = batch.slice(low, step)
            rows = _matrix(part["vector"])
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([part["id"].to_numpy()], pa.list_(pa.int64())),
                "vectors": pa.array([rows.tobytes()], pa.binary()),
                "largest": pa.array([np.sqrt((rows * rows).sum(axis=1)).max(initial=0.0)]),
            })


def scores(asked: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows; of rows of unlike length, the components both have."""
    width = min(asked.shape[1], held.shape[1])
    a, b = asked[:, :width], held[:, :width]
    bound = np.sqrt((a * a).sum(axis=1).max(initial=0.0)) * np.sqrt((b * b).sum(axis=1).max(initial=0.0))
    if bound < 2**52:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(np.dot(whole(a), whole(b).T), -LARGEST_SCORE, LARGEST_SCORE).astype(np.int64)


def _scored_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, their lowest scores of interest, candidate ids, scores) of each pair of blocks."""
    for batch in batches:
        for row in range(batch.num_rows):
            asked = batch["asked"][row].values
            queries = asked.field("id").to_numpy()
            ids = batch["ids"][row].values.to_numpy()
            held = np.frombuffer(batch["vectors"][row].as_buffer(), np.float64).reshape(len(ids), -1)
            found = scores(_matrix(asked.field("vector")), held)
            found[queries[:, None] == ids] = np.iinfo(np.int64).min
            yield queries, asked.field("low").to_numpy(), ids, found


def _histograms(step: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, low, _, found in _scored_pairs(batches):
            inside = found >= low[:, None]
            row = np.nonzero(inside)[0]
            bins = np.minimum((found[inside] - low[row]) // step, BINS)
            counts = np.bincount(row * (BINS + 1) + bins, minlength=len(queries) * (BINS + 1)).reshape(len(queries), -1)
            higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
            row, bins = np.nonzero((counts > 0) & (higher < k))
            yield pa.RecordBatch.from_pydict({"id": queries[row], "bin": bins, "n": counts[row, bins]})

    return count


def _best(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, low, ids, found in _scored_pairs(batches):
            row, column = np.nonzero(found >= low[:, None])
            order = np.lexsort((ids[column], -found[row, column], row))
            row, column = row[order], column[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            row, column = row[place < k], column[place < k]
            yield pa.RecordBatch.from_pydict({"query_id": queries[row], "vec_id": ids[column], "score": found[row, column]})

    return select


def top_matches(vectors: DataFrame, queries: DataFrame, k: int, scale: float = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables hold ``vec_id`` and ``embedding``.  Components are multiplied by
    ``scale`` and rounded down first.  A query is compared with all rows but
    those of its own id; equal scores go to the smaller ``vec_id``, and with
    fewer than ``k`` candidates all are returned.  Rows with a NULL id or vector,
    or with a NULL or non-finite component, take no part.  Repeated candidate
    rows are listed each; of query rows that share an id, the smallest vector is
    asked.  Vectors of unlike length are compared on the components that both
    have.  Without queries or candidates the result is empty.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < 2.0**62, F.lit(False)))
    rows = lambda df: df.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("bigint").alias("id"), whole.alias("vector")
    )
    asked = stored(rows(queries).groupBy("id").agg(F.min("vector").alias("vector")), "match-queries")
    held = stored(rows(vectors).mapInArrow(_packed, _BLOCK), "match-blocks")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size = asked.agg(F.count(F.lit(1)).alias("rows"), F.sum(8 * F.size("vector")).alias("bytes"), F.max(length).alias("largest")).first()
    longest = held.agg(F.max("largest")).first()[0]
    if not size["rows"] or longest is None:
        return held.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")

    blocks = math.ceil(max(size["rows"] / BLOCK_ROWS, size["bytes"] / (8 * BLOCK_CELLS)))
    bound = min(math.ceil(size["largest"] * longest * (1 + 1e-9)) + 1, LARGEST_SCORE)

    def pairs(lows: DataFrame) -> DataFrame:
        """Every block of candidates with every block of queries and their lowest scores of interest."""
        member = F.collect_list(F.struct("id", "vector", "low")).alias("asked")
        grouped = lows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")).agg(member)
        if size["bytes"] <= BROADCAST_BYTES:
            grouped = F.broadcast(grouped)
        spread = held.select("ids", "vectors", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        return spread.join(grouped, "block").select("ids", "vectors", "asked")

    lows, step = asked.withColumn("low", F.lit(-bound).cast("bigint")), math.ceil((2 * bound + 1) / BINS)
    downwards = Window.partitionBy("id").orderBy(F.desc("bin"))
    while True:
        counts = pairs(lows).mapInArrow(_histograms(step, k), "id bigint, bin bigint, n bigint").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        # The highest bin that, with those above it, holds k scores; queries with fewer candidates keep their low end.
        reached = counts.withColumn("reached", F.sum("n").over(downwards)).filter(F.col("reached") >= k)
        kth = reached.groupBy("id").agg(F.max("bin").alias("bin"))
        lows = stored(
            lows.join(kth, "id", "left").select("id", "vector", (F.col("low") + F.coalesce("bin", F.lit(0)) * step).alias("low")),
            "match-lows",
        )
        if step == 1:
            break
        step = math.ceil(step / BINS)
    best = pairs(lows).mapInArrow(_best(k), "query_id bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding of a data folder among all others."""
    vectors = read_parquet(spark, table_path(data_dir, "embeddings"))
    return top_matches(vectors, vectors.filter("vec_id % 50 = 0"), 5)
