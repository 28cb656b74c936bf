"""Tables in the session catalog, read and written by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def qualified(name: str, database: str | None = None) -> str:
    """``database.name`` with both parts quoted, or just the quoted name."""
    parts = [database, name] if database else [name]
    return ".".join(f"`{p}`" for p in parts)


def read_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Reads a whole table by database and table name."""
    return spark.table(qualified(name, database))


def save_table(df: DataFrame, name: str, database: str | None = None, fmt: str = "parquet") -> None:
    """Saves a DataFrame as a catalog table, replacing an earlier one; creates the database if needed."""
    spark = df.sparkSession
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    df.write.mode("overwrite").format(fmt).saveAsTable(qualified(name, database))


def save_bucketed_table(
    df: DataFrame,
    name: str,
    database: str,
    key: str,
    buckets: int,
    path: str,
    database_location: str | None = None,
) -> DataFrame:
    """Saves ``df`` as an external Parquet table bucketed and sorted by ``key``; returns the table.

    A join on ``key`` against a bucketed table shuffles only the other side,
    which matters when a stream joins the same large table every micro-batch.
    """
    spark = df.sparkSession
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    (
        df.write.mode("overwrite")
        .format("parquet")
        .option("path", path)
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(qualified(name, database))
    )
    return spark.table(qualified(name, database))
