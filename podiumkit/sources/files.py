"""File sources and sinks: raw tables, CSV and Parquet, on any Hadoop URI.

Raw tables are always read with a declared schema, so Spark never runs an
inference pass and every raw column stays text.  CSV options are chosen so a
round trip is exact: NULL is written as a marker distinct from ``''``,
quotes are doubled rather than backslash-escaped, white space is kept and
values may span lines.  A text that looks like the marker gets one more
backslash in the file, which reading takes off again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podiumkit import schemas

# The text that stands for NULL in CSV files.
CSV_NULL = "\\N"
# Values may span lines, so a CSV file is read by one task; files are cut at this many rows.
CSV_ROWS_PER_FILE = 1_000_000

# Session setting: the number of tasks that parse a raw table.
PARSE_TASKS = "spark.podiumkit.parseTasks"

CSV_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads Parquet, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Deals the rows out to as many tasks as the session's ``spark.podiumkit.parseTasks`` asks for; off by default.

    A table written as a single row group is otherwise read and parsed by one
    task.  Tables of several files are parsed in parallel anyway.
    """
    tasks = df.sparkSession.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def read_athlete_bios(spark: SparkSession, path: str) -> DataFrame:
    """Raw biographies, sixteen text columns."""
    return spread(read_parquet(spark, path, schemas.ATHLETE_BIOS))


def read_event_results(spark: SparkSession, path: str) -> DataFrame:
    """Raw results, eight text columns."""
    return spread(read_parquet(spark, path, schemas.EVENT_RESULTS))


def read_result_feed(spark: SparkSession, path: str) -> DataFrame:
    """Feed messages as a bounded table."""
    return read_parquet(spark, path, schemas.RESULT_FEED)


def _text_columns(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*(
        change(df[f"`{field.name}`"]).alias(field.name) if isinstance(field.dataType, T.StringType) else df[f"`{field.name}`"]
        for field in df.schema
    ))


def _mark_text(text: Column) -> Column:
    return F.when(text.rlike(r"^\\+N$"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unmark_text(text: Column) -> Column:
    return F.when(text.rlike(r"^\\{2,}N$"), F.substring(text, 2, F.length(text))).otherwise(text)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Reads CSV with a header row.

    With a ``schema`` no inference pass runs; without one, types are
    inferred, which reads the data an extra time.
    """
    opts = dict(CSV_READ_OPTIONS)
    opts.update(options or {})
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return _text_columns(reader.csv(path), _unmark_text)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Writes Parquet, replacing earlier output; a failed write raises."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, options: Mapping[str, str] | None = None) -> None:
    """Writes CSV with one header row per file and no row index, replacing earlier output."""
    opts = {**CSV_OPTIONS, "maxRecordsPerFile": str(CSV_ROWS_PER_FILE)}
    opts.update(options or {})
    _text_columns(df, _mark_text).write.mode("overwrite").options(**opts).csv(path)
