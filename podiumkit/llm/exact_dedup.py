"""Exact duplicates with streaming state that never expires.

Documents arrive as a stream of files.  The state holds one entry per digest of
the normalised text, on disk in RocksDB: how many rows had it, the id of the
row to keep, and the file that holds this row's text.  It is never dropped, so
a copy is recognised however late it arrives.  A digest hit is then settled on
the texts themselves: the rows concerned are read again and compared with the
kept row's whole text, and texts that only share a digest are told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumkit.llm.tables import small_side, stored
from podiumkit.session import run_folder
from podiumkit.sources.files import table_path
from podiumkit.streaming.feed import is_folder

# State on disk, without reserving megabytes for each of many small partitions.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SCHEMA = "doc_id bigint, text string"


def normalised(text: str = "text") -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    without_spaces = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(" "), F.lit(""))
    return F.regexp_replace(without_spaces, r"[\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def document_stream(spark: SparkSession, path: str, max_bytes_per_batch: str | None = None) -> DataFrame:
    """Documents as a stream of Parquet files: a folder that files land in, or one file."""
    reader = spark.readStream.schema(SCHEMA)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def update_index(docs: DataFrame, index_path: str, checkpoint: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Feeds all documents that have landed into the digest index and waits for it.

    ``docs`` is a stream of ``doc_id`` and ``text``.  Each micro-batch writes the
    entries that it changed into a folder of its own under ``index_path``; a
    batch that is repeated after a failure replaces its folder.  Run again with
    the same ``checkpoint``, it continues with the state it had.
    """
    spark = docs.sparkSession
    rank = F.struct(
        F.length(F.coalesce("text", F.lit(""))).alias("points"), (-F.col("doc_id")).alias("order"),
        F.col("_metadata.file_path").alias("file"),
    )
    state = docs.select(digest(normalised()).alias("digest"), rank.alias("rank")).groupBy("digest").agg(
        F.max("rank").alias("best"), F.count(F.lit(1)).alias("group_size")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("digest", (-F.col("best.order")).alias("keep_id"), "best.file", "group_size").write.mode(
            "overwrite"
        ).parquet(f"{index_path}/batch={batch_id}")

    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        query = (
            state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).foreachBatch(write).start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    """The newest entry of every digest: digest, keep_id, file, group_size."""
    written = spark.read.schema("digest string, keep_id bigint, file string, group_size bigint, batch bigint").parquet(index_path)
    newest = F.max(F.struct("batch", "keep_id", "file", "group_size")).alias("entry")
    return written.groupBy("digest").agg(newest).select("digest", "entry.keep_id", "entry.file", "entry.group_size")


def exact_duplicates(spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without ASCII white space; NULL
    counts as empty, so NULL, empty and blank texts form one group.  The row
    with the most code points in its original text stays, then the smallest
    doc_id; a NULL id loses such a tie.  Rows that repeat an id along with its
    text each count in ``group_size`` and are all marked as kept or not alike.
    An empty table gives an empty result.
    """
    docs = spark.read.schema(SCHEMA).parquet(path)
    work = run_folder(spark, "exact-index")
    if not docs.take(1):
        return docs.select(
            "doc_id", F.col("doc_id").alias("keep_id"), F.lit(0).cast("bigint").alias("group_size"),
            F.lit(True).alias("kept"), F.sha2("text", 256).alias("text_sha256"),
        )
    update_index(document_stream(spark, path), f"{work}/index", f"{work}/checkpoint", digest)
    index = read_index(spark, f"{work}/index")
    body = normalised()
    rows = stored(docs.select("doc_id", digest(body).alias("digest"), F.sha2(body, 256).alias("text_sha256")), "exact-rows")
    placed = stored(rows.join(index, "digest"), "exact-placed")
    apart = _told_apart(docs, placed)
    found = placed.join(apart, ["digest", "text_sha256"], "left")
    keep_id = F.when(F.col("own_size").isNull(), F.col("keep_id")).otherwise(F.col("own_keep"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("own_size", "group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256",
    )


def _told_apart(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Groups by whole text for digests under which different texts met; mostly empty."""
    hits = placed.filter("group_size > 1").select("doc_id", "digest", "keep_id").distinct()
    texts = docs.join(small_side(hits), docs["doc_id"].eqNullSafe(hits["doc_id"])).select(
        docs["doc_id"], "text", normalised().alias("body"), "digest", "keep_id"
    )
    keepers = texts.filter(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("digest").agg(F.min("body").alias("kept_body"))
    mixed = stored(
        texts.join(keepers, "digest").filter("body != kept_body").select("digest").distinct(), "exact-mixed"
    )
    best = F.max(F.struct(F.length(F.coalesce("text", F.lit(""))).alias("points"), (-F.col("doc_id")).alias("order")))
    return (
        texts.join(small_side(mixed), "digest").groupBy("digest", "body")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("own_size"))
        .select("digest", F.sha2("body", 256).alias("text_sha256"), (-F.col("best.order")).alias("own_keep"), "own_size")
    )


def documents_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among the documents of a data folder."""
    return exact_duplicates(spark, table_path(data_dir, "documents"))
