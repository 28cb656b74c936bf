"""Stored queries kept as ``.sql`` files and run as Spark SQL over views."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def read_query(path: str) -> str:
    """The text of a query file, without a trailing semicolon."""
    with open(path, encoding="utf-8") as handle:
        return handle.read().strip().rstrip(";")


def stored_query_path(name: str) -> str:
    """Path of a query file shipped with this package, such as ``athletes_projection``."""
    return str(resources.files("podiumkit.sql").joinpath(f"{name}.sql"))


def stored_query(name: str) -> str:
    """The text of a query shipped with this package."""
    return read_query(stored_query_path(name))


def run_sql_file(spark: SparkSession, path: str) -> DataFrame:
    """Runs the query in a file as Spark SQL over the session's views and tables."""
    return spark.sql(read_query(path))
