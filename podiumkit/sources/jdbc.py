"""Relational databases over JDBC.

A query is pushed to the database as a subquery; with a numeric
``partition_column`` and bounds, Spark opens ``num_partitions`` connections
that each read one stride, instead of one connection reading everything.
Credentials come from the caller's options, never from this package.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Loads a table or the result of a query from a database."""
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    reader = spark.read.format("jdbc").option("url", url)
    if query is not None:
        # A subquery alias works with partitioned reads, unlike the 'query' option.
        reader = reader.option("dbtable", f"({query.strip().rstrip(';')}) q")
    else:
        reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None) -> None:
    """Replaces a database table with the rows of ``df``; a failed write raises."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
