"""Ingest of the live result feed with Structured Streaming.

The feed delivers some messages more than once, and copies may differ.  The copy
that landed first decides: it gives a message its arrival and its content, and the
message is late if it arrived more than an hour after it was sent.  The first copy
of every message is kept in the stream's state, on disk and for good, so it does
not matter in which order copies land or how far apart.

Each micro-batch passes on only messages that are new or have a new first copy.
On-time messages are cleaned exactly as batch results are and appended to the
results table; late ones go to the late-arrivals table.  When an earlier copy turns
up after a message was written, its former row is withdrawn: written once more with
``change`` -1 instead of 1.  Readers leave withdrawn rows out, and live counts add
up ``change``, so every report ends where a run over the whole feed would.

Both writes go to a folder named after the batch id and a batch whose folders are
complete is never written again, so a restart that replays a batch neither loses
nor repeats messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podiumkit import schemas
from podiumkit.functions.numeric import int_div
from podiumkit.operators.cleaning import clean_results_columns
from podiumkit.session import disk_backed_state

# A message is late when it arrives more than this long after it was sent.
LATE_AFTER_SECONDS = 3600

# One row per message: its identity, times and the raw result columns.
ARRIVALS = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), True),
        T.StructField("sent_at", T.TimestampType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
    + list(schemas.EVENT_RESULTS.fields)
)

# The results table: cleaned on-time messages, with the raw id and name text.
CLEAN_FEED_COLUMNS = ["msg_id", "sent_at", "arrived_at"] + schemas.RESULTS_CLEAN.fieldNames()
RESULTS_TABLE = T.StructType(
    [ARRIVALS["msg_id"], ARRIVALS["sent_at"], ARRIVALS["arrived_at"]]
    + list(schemas.RESULTS_CLEAN.fields)
    + [T.StructField("raw_athlete_id", T.StringType(), True)]
    + [T.StructField("raw_as_name", T.StringType(), True)]
)
# The late-arrivals table.
LATE_TABLE = T.StructType(
    [ARRIVALS["msg_id"], ARRIVALS["sent_at"], ARRIVALS["arrived_at"]]
    + [T.StructField("delay_seconds", T.LongType(), True)]
)
# In both tables: 1 for a row that is added, -1 for an earlier row that is withdrawn.
CHANGE = T.StructField("change", T.IntegerType(), True)


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed as a stream of Parquet files landing in ``folder``, with the declared schema."""
    reader = spark.readStream.schema(schemas.RESULT_FEED)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def first_copies(feed: DataFrame) -> DataFrame:
    """The first copy of every message, and when the feed took in this and the message's other copies.

    A copy carries the time of the micro-batch that took it in.  Copies are
    reduced before the shuffle, so a message delivered a great many times moves
    as one row per task.
    """
    copies = feed.withColumn("taken_at", F.current_timestamp())
    return copies.groupBy("msg_id").agg(
        F.min(F.struct("landed_at", "sent_at", *schemas.RESULT_COLUMNS, "taken_at")).alias("first"),
        F.min("taken_at").alias("known_since"),
        F.max("taken_at").alias("touched_at"),
    )


def changed_messages(copies: DataFrame) -> DataFrame:
    """Messages that are new in a micro-batch, or whose first copy is, with ``revised`` for the latter.

    The first copy is news exactly if it came with the batch that touched the
    message last.
    """
    return copies.filter("first.taken_at = touched_at").select(
        "msg_id", "first.sent_at", F.col("first.landed_at").alias("arrived_at"),
        *(F.col(f"first.{name}") for name in schemas.RESULT_COLUMNS),
        (F.col("known_since") < F.col("touched_at")).alias("revised"),
    )


def delay_seconds():
    """Whole seconds from sending to arrival, rounded down."""
    micros = F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("sent_at"))
    return int_div(micros - F.pmod(micros, F.lit(1_000_000)), F.lit(1_000_000))


def is_late():
    """Arrival more than an hour after sending; arriving early is not late."""
    micros = F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("sent_at"))
    return micros > F.lit(LATE_AFTER_SECONDS * 1_000_000)


def clean_feed_rows(arrivals: DataFrame) -> DataFrame:
    """On-time messages as cleaned results, keeping the raw id and name text for attribution."""
    return arrivals.select(
        "msg_id",
        "sent_at",
        "arrived_at",
        *clean_results_columns(),
        F.col("athlete_id").alias("raw_athlete_id"),
        F.col("as_name").alias("raw_as_name"),
    )


def late_rows(arrivals: DataFrame) -> DataFrame:
    """Late messages with their delay."""
    return arrivals.select("msg_id", "sent_at", "arrived_at", delay_seconds().alias("delay_seconds"))


def _file_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None


def _path_exists(spark: SparkSession, path: str) -> bool:
    return _file_status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names an existing folder (rather than a file) on its file system."""
    status = _file_status(spark, path)
    return status is not None and status.isDirectory()


def without_withdrawn(rows: DataFrame) -> DataFrame:
    """Rows that stand: those added and not withdrawn later.  Withdrawals are rare, so the join is small."""
    withdrawn = rows.filter("change < 0").select("msg_id", "arrived_at")
    return rows.filter("change > 0").join(withdrawn, ["msg_id", "arrived_at"], "left_anti").select(*rows.columns)


def batch_writer(results_path: str, late_path: str):
    """A ``foreachBatch`` function that splits messages into the two tables, once per batch id."""
    tables = {
        results_path: (RESULTS_TABLE, lambda rows: clean_feed_rows(rows.filter(~is_late()))),
        late_path: (LATE_TABLE, lambda rows: late_rows(rows.filter(is_late()))),
    }

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending = [path for path in tables if not _path_exists(spark, f"{path}/batch_id={batch_id}/_SUCCESS")]
        if not pending:
            return
        messages = changed_messages(batch).persist()
        try:
            revised = messages.filter("revised").select("msg_id")
            any_revised = bool(revised.take(1))
            for path in pending:
                schema, derive = tables[path]
                rows = derive(messages).withColumn("change", F.lit(1))
                if any_revised:
                    former = read_table(spark, path, schema, before_batch=batch_id).join(revised, "msg_id", "left_semi")
                    rows = rows.unionByName(former.withColumn("change", F.lit(-1)))
                rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            messages.unpersist()

    return write


def ingest_feed(
    feed: DataFrame,
    results_path: str,
    late_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Starts the ingest: one row per message, split into on-time results and late arrivals.

    Returns the running query.  ``available_now`` processes what has landed
    and stops; otherwise the query runs on ``processing_time`` triggers.  The
    state lies on disk whatever the session's settings.
    """
    writer = (
        first_copies(feed)
        .writeStream.outputMode("update").foreachBatch(batch_writer(results_path, late_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    with disk_backed_state(feed.sparkSession):
        return writer.start()


def read_table(spark: SparkSession, path: str, schema: T.StructType, before_batch: int | None = None) -> DataFrame:
    """The rows of an ingest table that stand, after all batches or those before one; empty when none is written yet."""
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, CHANGE, T.StructField("batch_id", T.LongType())])).parquet(path)
    if before_batch is not None:
        rows = rows.filter(F.col("batch_id") < before_batch)
    return without_withdrawn(rows).select(*schema.fieldNames())


def stream_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An ingest table as a stream of its new batch folders, with ``change``."""
    columns = T.StructType([*schema.fields, CHANGE])
    return spark.readStream.schema(columns).parquet(f"{path}/batch_id=*").select(*columns.fieldNames())
