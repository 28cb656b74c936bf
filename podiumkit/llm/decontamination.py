"""Finds benchmark items in documents by SimHash windows and exact confirmation.

A shingle (five words, lower-cased) that a document shares with an item marks
where the item would lie.  The window of the item's size there gets a 64-bit
SimHash.  Items are indexed by five blocks of theirs, of 12 or 13 bits, each
under all values up to three bits away: of two fingerprints at most 19 bits
apart, one block differs in three bits at most, so none within that radius is
missed.
Candidates are confirmed by the exact similarity of their shingles, weighted by
length so that longer words count more.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumkit.llm.tables import documents, small_side, stored
from podiumkit.sources.files import read_parquet, table_path

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
RADIUS = 19
_BLOCK_BITS = [13, 13, 13, 13, 12]
_NEAR = [mask for mask in range(1 << max(_BLOCK_BITS)) if mask.bit_count() <= RADIUS // len(_BLOCK_BITS)]
_SPACE = r"[\x20\x09-\x0D]+"


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Adds ``keys`` and ``weights``, the fingerprint and characters of every run of five words.

    Texts with fewer words are left out.
    """
    words = F.split(F.btrim(F.lower("text"), F.lit(" \t\n\r\x0b\x0c")), _SPACE)
    starts = lambda w: F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))
    run = lambda w, i: [F.get(w, i + k) for k in range(SHINGLE_WORDS)]
    keys = _once(words, lambda w: F.transform(starts(w), lambda i: F.when(i + SHINGLE_WORDS <= F.size(w), F.xxhash64(*run(w, i)))))
    weights = _once(words, lambda w: F.transform(starts(w), lambda i: F.length(F.concat(*run(w, i)))))
    return texts.select("*", keys.alias("keys"), weights.alias("weights")).filter(F.get("keys", F.lit(0)).isNotNull())


def simhash(keys: Column) -> Column:
    """64-bit SimHash of an array of 64-bit keys: each bit as most keys have it.

    Four counters of 16 bits share a number, so 16 sums count all 64 bits.
    """
    lanes = F.array(*[
        F.aggregate(
            keys, F.lit(0).cast("bigint"),
            lambda total, key: total + F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(0x0001000100010001)),
        )
        for shift in range(16)
    ])
    count = lambda sums, bit: F.shiftrightunsigned(F.get(sums, F.lit(bit % 16)), bit // 16 * 16).bitwiseAND(F.lit(0xFFFF))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    return _once(lanes, lambda sums: reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.when(2 * count(sums, bit) > F.size(keys), F.shiftleft(one, bit // 16 * 16 + bit % 16)).otherwise(none) for bit in range(64)],
    ))


def _blocks(fingerprint: str) -> Column:
    return F.array(*[
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned(fingerprint, sum(_BLOCK_BITS[:i])).bitwiseAND(F.lit((1 << bits) - 1)).alias("value"),
        )
        for i, bits in enumerate(_BLOCK_BITS)
    ])


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, words, similarity): each item found in a document, at its best place.

    Takes ``doc_id`` and ``text`` of all documents and ``item_id`` and ``text``
    of the benchmark.  ``start`` is a word position.  NULL texts and texts or
    items with fewer than five words match nothing; items with equal texts are
    all reported; rows with a NULL id are ignored.
    """
    wanted = _with_shingles(items.filter("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text"))
    wanted = stored(wanted.select("item_id", "keys", "weights", simhash(F.col("keys")).alias("print")), "leak-items")
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    places = stored(
        wanted.select(F.size("keys").alias("length"), F.posexplode("keys").alias("offset", "key")).distinct(), "leak-places"
    )
    windows = stored(
        _with_shingles(texts).select("doc_id", F.size("keys").alias("all"), F.posexplode("keys").alias("at", "key"))
        .join(small_side(places), "key")
        .select("doc_id", F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("all") - F.col("length"))).alias("start"), "length")
        .distinct(),
        "leak-windows",
    )
    hit = small_side(stored(windows.select("doc_id").distinct(), "leak-docs"))
    found = _with_shingles(texts.join(hit, "doc_id", "left_semi")).select("doc_id", "keys", "weights")
    cut = lambda name: F.slice(name, F.col("start") + 1, F.col("length"))
    contents = stored(
        found.join(windows, "doc_id").select("doc_id", "start", "length", cut("keys").alias("keys"), cut("weights").alias("weights")),
        "leak-contents",
    )
    prints = contents.withColumn("print", simhash(F.col("keys")))
    near = F.array(*[F.lit(mask) for mask in _NEAR])
    index = stored(
        wanted.select("item_id", F.col("print").alias("item_print"), F.explode(_blocks("print")).alias("b"))
        .select("item_id", "item_print", "b.block", F.explode(F.transform(near, lambda m: m.bitwiseXOR(F.col("b.value")))).alias("value")),
        "leak-index",
    )
    pairs = (
        prints.select("doc_id", "start", "length", "print", F.explode(_blocks("print")).alias("b"))
        .select("doc_id", "start", "length", "print", "b.block", "b.value")
        .join(small_side(index), ["block", "value"])
        .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("doc_id", "start", "length", "item_id").distinct()
    )
    both = pairs.join(contents, ["doc_id", "start", "length"]).join(
        wanted.select("item_id", F.col("keys").alias("item_keys"), F.col("weights").alias("item_weights")), "item_id"
    )
    total = lambda weights: F.aggregate(weights, F.lit(0), lambda a, w: a + w)
    # A shingle counts as often as both sides have it.
    times = lambda keys, key: F.size(F.filter(keys, lambda k: k == key))
    common = F.aggregate(
        F.array_intersect("keys", "item_keys"), F.lit(0),
        lambda sum, key: sum + F.element_at("item_weights", F.array_position("item_keys", key).cast("int"))
        * F.least(times("keys", key), times("item_keys", key)),
    )
    similarity = F.col("common") / (total(F.col("weights")) + total(F.col("item_weights")) - F.col("common"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("order"), "length")).alias("best")
    return (
        both.withColumn("common", common).withColumn("similarity", similarity).filter(F.col("similarity") >= MIN_SIMILARITY)
        .groupBy("doc_id", "item_id").agg(best)
        .select("doc_id", "item_id", (-F.col("best.order")).alias("start"), (F.col("best.length") + SHINGLE_WORDS - 1).alias("words"), "best.similarity")
    )


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents of a data folder."""
    return leaks(documents(spark, data_dir), read_parquet(spark, table_path(data_dir, "benchmark")))
