"""Near-duplicate documents by HyperMinHash sketches and exact confirmation.

A document is its set of distinct word shingles.  One pass over the texts
makes a sketch per document: shingles fall into buckets, and each bucket keeps
its smallest hash as a 16-bit register, the number of leading zeros and the
ten bits that follow (HyperMinHash).  An empty bucket borrows from others in a
fixed order, so short texts have full sketches as well.  Documents that agree
on all registers of a band become candidates; the similarity estimated from
all registers, corrected for chance agreement, drops most false ones; the rest
are confirmed on the full shingle sets.

Groups of any size stay affordable without forming all their pairs:

* documents with the same shingle set are one class, represented by the
  smallest id;
* in each band a group is first compared with one of its members only, another
  one in each band, which already joins most groups into one component;
* what remains are pairs across components.  How far down the common shingles
  of two sets begin, from the rarest on, bounds their similarity before the
  pair is formed; only pairs that can still reach the threshold are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumkit.llm import textops
from podiumkit.llm.tables import documents, small_side, stored
from podiumkit.operators.components import connected_components
from podiumkit.session import settings

SHINGLE_WORDS = 5
# Similarity from which two documents are linked, in percent.
MIN_PERCENT = 75
BANDS = 40
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
# An estimate from 200 registers has a standard deviation of at most 0.035 at
# the threshold; pairs estimated this far below it are not confirmed.
ESTIMATE_MARGIN = 0.17
# Whole texts and shingle lists go to Python in batches of this many rows, since each takes kilobytes.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
# Text whose shingles are in memory at once.
CHUNK_BYTES = 1 << 18

_EMPTY = np.uint64(2**64 - 1)
_LENDERS = np.array([np.random.default_rng(bucket).permutation(REGISTERS) for bucket in range(REGISTERS)])


def sketch(text: np.ndarray, shingles: np.ndarray, texts: int) -> np.ndarray:
    """Registers (texts x REGISTERS) of shingle sets given as (text index, fingerprint)."""
    lowest = np.full(texts * REGISTERS, _EMPTY)
    bucket = ((shingles >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    np.minimum.at(lowest, text * REGISTERS + bucket.astype(np.int64), textops.mix(shingles))
    own = lowest.reshape(texts, REGISTERS)
    full = own.copy()
    row, column = np.nonzero((own == _EMPTY) & (own != _EMPTY).any(axis=1)[:, None])
    for turn in range(REGISTERS):
        if not len(row):
            break
        lent = own[row, _LENDERS[column, turn]]
        full[row, column] = lent
        row, column = row[lent == _EMPTY], column[lent == _EMPTY]
    mantissa, exponent = np.frexp(full.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63).astype(np.uint16)
    following = np.minimum((mantissa - 0.5) * 2 ** (MANTISSA_BITS + 1), 2**MANTISSA_BITS - 1)
    return (zeros << MANTISSA_BITS) | following.astype(np.uint16)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in textops.chunks(batch["text"], CHUNK_BYTES):
            texts = len(chunk.bounds) - 1
            text, shingles = textops.shingle_sets(textops.words(chunk, fold_case=True), SHINGLE_WORDS)
            sizes = np.bincount(text, minlength=texts)
            registers = sketch(text, shingles, texts)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in
                    (shingles, textops.mix(shingles ^ np.uint64(0xA5A5A5A5)))]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"][chunk.rows],
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_a": pa.array((sums[0][ends[1:]] - sums[0][ends[:-1]]).view(np.int64)),
                "set_b": pa.array((sums[1][ends[1:]] - sums[1][ends[:-1]]).view(np.int64)),
                "registers": pa.array([r.tobytes() if n else None for r, n in zip(registers, sizes)], pa.binary()),
            })


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in textops.chunks(batch["text"], CHUNK_BYTES):
            text, shingles = textops.shingle_sets(textops.words(chunk, fold_case=True), SHINGLE_WORDS)
            ends = np.searchsorted(text, np.arange(len(chunk.bounds)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"][chunk.rows],
                "shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles.view(np.int64))),
            })


def chance_agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of registers on which disjoint sets of these sizes agree by chance."""
    edges = np.concatenate([[0.0], 2.0 ** -np.arange(63, -1, -1)])
    share = [np.diff(-np.exp(-np.outer(np.maximum(n / REGISTERS, 1), edges)), axis=1) for n in (left, right)]
    return (share[0] * share[1]).sum(axis=1) / 2**MANTISSA_BITS


def _estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    least = MIN_PERCENT / 100 - ESTIMATE_MARGIN
    for batch in batches:
        left, right = (
            np.frombuffer(b"".join(batch[side].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            for side in ("left_registers", "right_registers")
        )
        chance = chance_agreement(batch["left_size"].to_numpy(), batch["right_size"].to_numpy())
        similar = ((left == right).mean(axis=1) - chance) / (1 - chance)
        yield batch.select(["left", "right"]).filter(pa.array(similar >= least))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = []
        for name in ("left_shingles", "right_shingles"):
            lists = batch[name]
            sides.append((lists.offsets.to_numpy(), lists.values.to_numpy()))
        keep = []
        for i in range(batch.num_rows):
            a, b = (values[at[i] : at[i + 1]] for at, values in sides)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= MIN_PERCENT * (len(a) + len(b) - shared))
        yield batch.select(["left", "right"]).filter(pa.array(keep, pa.bool_()))


def shingle_lists(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents listed in ``ids``, a stored table of ids."""
    chosen = docs.select("doc_id", "text").join(small_side(ids), "doc_id", "left_semi")
    return chosen.mapInArrow(_shingle_lists, "doc_id bigint, shingles array<bigint>")


def _with_both(pairs: DataFrame, table: DataFrame, columns: dict[str, str]) -> DataFrame:
    for side in ("left", "right"):
        named = [F.col(column).alias(f"{side}_{short}") for column, short in columns.items()]
        pairs = pairs.join(table.select(F.col("doc_id").alias(side), *named), side)
    return pairs


def links_among(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (left, right) whose shingle sets reach the threshold, as a stored table."""
    with settings(docs.sparkSession, SMALL_BATCHES):
        sized = _with_both(pairs, classes, {"registers": "registers", "n_shingles": "size"})
        likely = stored(sized.mapInArrow(_estimated, "left bigint, right bigint"), "near-likely")
        ids = likely.select(F.explode(F.array("left", "right")).alias("doc_id")).distinct()
        sets = shingle_lists(docs, stored(ids, "near-ids"))
        checked = _with_both(likely, stored(sets, "near-sets"), {"shingles": "shingles"})
        return stored(checked.mapInArrow(_confirmed, "left bigint, right bigint"), "near-links")


def _close_in_size(left: str, right: str) -> F.Column:
    return 100 * F.least(left, right) >= MIN_PERCENT * F.greatest(left, right)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Words are lower-cased for A-Z.  ``component_id`` is the smallest doc_id
    reachable over links of similarity 0.75 or more, ``kept`` says whether the
    document is that one.  A text with fewer than five words is compared as one
    shingle; a NULL text or one without words is linked with nothing and kept.
    A document with a NULL id stays in the result, kept and linked with
    nothing.  Rows that repeat an id are treated as copies of one document.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with settings(docs.sparkSession, SMALL_BATCHES):
        sketches = stored(
            texts.mapInArrow(_sketches, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary"),
            "near-sketches",
        )
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*same)
        .agg(F.min(F.struct("doc_id", "registers")).alias("first"))
        .select(*same, "first.*"),
        "near-classes",
    )
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    width = 2 * BAND_REGISTERS
    banded = classes.select("doc_id", "n_shingles", "registers", band).select(
        "doc_id", "n_shingles",
        F.xxhash64("band", F.substring("registers", F.col("band") * width + 1, F.lit(width))).alias("bucket"),
    )
    leaders = (
        banded.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.min(F.struct(F.xxhash64("doc_id", "bucket").alias("turn"), "doc_id", "n_shingles")).alias("leader"),
        )
        .filter("members > 1")
        .select("bucket", "members", F.col("leader.doc_id").alias("leader"), F.col("leader.n_shingles").alias("leader_size"))
    )
    groups = stored(banded.join(leaders, "bucket"), "near-groups")
    pair = [F.least("doc_id", "leader").alias("left"), F.greatest("doc_id", "leader").alias("right")]
    first = groups.filter((F.col("doc_id") != F.col("leader")) & _close_in_size("n_shingles", "leader_size"))
    links = links_among(texts, classes, first.select(*pair).distinct())
    rest = _pairs_across_components(texts, groups, connected_components(links))
    links = links.unionByName(links_among(texts, classes, rest))
    joined = classes.join(
        connected_components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(*same, F.coalesce("component", "doc_id").alias("component"))
    return (
        sketches.drop("registers")
        .join(joined, same, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _pairs_across_components(docs: DataFrame, groups: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs in different components that can still reach the threshold.

    Looks at the documents of buckets that hold several components.  Each set
    is ordered from its rarest shingle on; two sets share nothing before their
    first common shingle, so its places in both bound what they can share.
    Members of the component that most documents with a shingle belong to are
    compared with the others only, never with each other.
    """
    placed = groups.filter("members > 2").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.col("n_shingles").alias("size"), F.coalesce("component", "doc_id").alias("component")
    )
    several = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a < b")
    open_docs = stored(
        placed.join(several.select("bucket"), "bucket").select("doc_id", "size", "component").distinct(), "near-open"
    )
    with settings(docs.sparkSession, SMALL_BATCHES):
        sets = stored(shingle_lists(docs, open_docs.select("doc_id")).dropDuplicates(["doc_id"]), "near-open-sets")
    shingle = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    ranked = (
        shingle.join(shingle.groupBy("shingle").agg(F.count(F.lit(1)).alias("held_by")), "shingle")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("held_by", "shingle"))).alias("ranked"))
        .select("doc_id", F.posexplode("ranked").alias("place", "at"))
        .filter("at.held_by > 1")
        .join(open_docs, "doc_id")
        .filter(100 * (F.col("size") - F.col("place")) >= MIN_PERCENT * F.col("size"))
        .select(F.col("at.shingle").alias("shingle"), "doc_id", "component", "size", "place")
    )
    ranked = stored(ranked, "near-ranked")
    main = (
        ranked.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("docs"))
        .groupBy("shingle").agg(F.max_by("component", F.struct("docs", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
        .filter("parts > 1")
    )
    a, b = ranked.join(main, "shingle").filter("component != main").alias("a"), ranked.alias("b")
    least = MIN_PERCENT * (F.col("a.size") + F.col("b.size"))
    within_reach = [(100 + MIN_PERCENT) * (F.col(f"{x}.size") - F.col(f"{x}.place")) >= least for x in "ab"]
    return (
        a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
               & within_reach[0] & within_reach[1])
        .select(F.least("a.doc_id", "b.doc_id").alias("left"), F.greatest("a.doc_id", "b.doc_id").alias("right"))
        .distinct()
    )


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among the documents of a data folder."""
    return near_duplicates(documents(spark, data_dir))
