"""The batch run: clean, quarantine, join, report and publish.

Layers live under one root URI: ``clean/``, ``quarantine/`` and
``transformed/``.  The master table is written once and read back for the
five reports, so the join runs once per run instead of once per report, and
each report starts from columnar Parquet with only the columns it needs.
Every write replaces earlier output and a failed write fails the run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumkit import schemas
from podiumkit.operators import reports
from podiumkit.operators.cleaning import clean_athletes, clean_results, quarantine_athletes
from podiumkit.operators.master import build_master
from podiumkit.sources import files
from podiumkit.sources.sqlfiles import stored_query

CLEAN, QUARANTINE, TRANSFORMED = "clean", "quarantine", "transformed"

# Report name -> function of the master table.
REPORTS = {
    "year_total_points": reports.year_total_points,
    "podium_rate_by_age": reports.podium_rate_by_age,
    "podium_rate_by_country": reports.podium_rate_by_country,
    "podium_rate_by_discipline": reports.podium_rate_by_discipline,
    "physical_stats": reports.physical_stats,
}

def layer_path(root: str, layer: str, name: str) -> str:
    """Location of a published table: ``root/layer/name``."""
    return f"{root.rstrip('/')}/{layer}/{name}"


def publish(tables: Mapping[str, DataFrame], root: str, layer: str) -> dict[str, str]:
    """Writes each named table as Parquet under ``root/layer/name``; returns the paths."""
    paths = {}
    for name, df in tables.items():
        path = layer_path(root, layer, name)
        files.write_parquet(df, path)
        paths[name] = path
    return paths


def read_layer(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Reads a published table back."""
    return spark.read.parquet(layer_path(root, layer, name))


def run_pipeline(spark: SparkSession, bios: DataFrame, results: DataFrame, root: str) -> DataFrame:
    """Publishes every layer from the raw tables; returns one row count per written table."""
    publish(
        {"athletes_clean": clean_athletes(bios), "results_clean": clean_results(results)},
        root,
        CLEAN,
    )
    publish({"athletes_quarantine": quarantine_athletes(bios)}, root, QUARANTINE)

    athletes = read_layer(spark, root, CLEAN, "athletes_clean")
    results_clean = read_layer(spark, root, CLEAN, "results_clean")
    publish({"master": build_master(results_clean, athletes)}, root, TRANSFORMED)

    master = read_layer(spark, root, TRANSFORMED, "master")
    publish({name: fn(master) for name, fn in REPORTS.items()}, root, TRANSFORMED)
    return published_counts(spark, root)


def published_tables() -> list[tuple[str, str]]:
    """(layer, table) of every table a run publishes."""
    return (
        [(CLEAN, "athletes_clean"), (CLEAN, "results_clean"), (QUARANTINE, "athletes_quarantine")]
        + [(TRANSFORMED, "master")]
        + [(TRANSFORMED, name) for name in REPORTS]
    )


def published_counts(spark: SparkSession, root: str, tables: list[tuple[str, str]] | None = None) -> DataFrame:
    """Row count of every published table (or of the given (layer, table) pairs), read back."""
    parts = [
        read_layer(spark, root, layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name in (tables or published_tables())
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# The folders written by the CSV export.
CSV_EXPORTS = ("athletes_clean", "results_clean", "year_total_points", "podium_rate_by_country", "physical_stats")


def export_reports_csv(spark: SparkSession, bios: DataFrame, results: DataFrame, root: str) -> DataFrame:
    """Writes the clean tables and three reports as CSV folders; returns rows written per folder.

    The master table is materialised once as Parquet under ``root`` and the
    reports read it back.  Each folder is read back with its schema to count
    the data rows, header excluded.
    """
    athletes = clean_athletes(bios)
    results_clean = clean_results(results)
    master_path = f"{root.rstrip('/')}/_master"
    files.write_parquet(build_master(results_clean, athletes), master_path)
    master = spark.read.parquet(master_path)
    tables = {
        "athletes_clean": athletes,
        "results_clean": results_clean,
        "year_total_points": reports.year_total_points(master),
        "podium_rate_by_country": reports.podium_rate_by_country(master),
        "physical_stats": reports.physical_stats(master),
    }
    parts = []
    for name in CSV_EXPORTS:
        df = tables[name]
        path = f"{root.rstrip('/')}/{name}"
        files.write_csv(df, path)
        back = files.read_csv(spark, path, df.schema)
        parts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("file_name"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reconcile_layers(spark: SparkSession, root: str, bios: DataFrame, results: DataFrame) -> DataFrame:
    """Checks that a run's published layers reconcile with the raw tables and with each other.

    Each figure is a one-row aggregate; they are stacked as (check, side,
    value) rows and pivoted per check, with no join between them.
    """
    athletes = read_layer(spark, root, CLEAN, "athletes_clean")
    quarantine = read_layer(spark, root, QUARANTINE, "athletes_quarantine")
    results_clean = read_layer(spark, root, CLEAN, "results_clean")
    master = read_layer(spark, root, TRANSFORMED, "master")
    points = read_layer(spark, root, TRANSFORMED, "year_total_points")
    by_age = read_layer(spark, root, TRANSFORMED, "podium_rate_by_age")

    def figure(check: str, side: str, df: DataFrame, value) -> DataFrame:
        return df.agg(value.cast("bigint").alias("value")).select(
            F.lit(check).alias("check_name"), F.lit(side).alias("side"), "value"
        )

    rows = F.count(F.lit(1))
    per_id = athletes.filter(F.col("athlete_id").isNotNull()).groupBy("athlete_id").agg(rows.alias("n"))
    entries = results_clean.groupBy("athlete_id").agg(rows.alias("entries"))
    matched = entries.join(per_id, "athlete_id", "left")
    figures = [
        figure("athletes_split", "expected", bios, rows),
        figure("athletes_split", "actual", athletes, rows),
        figure("athletes_split", "actual", quarantine, rows),
        figure("results_kept", "expected", results, rows),
        figure("results_kept", "actual", results_clean, rows),
        figure("master_rows", "expected", matched, F.coalesce(F.sum(F.col("entries") * F.coalesce(F.col("n"), F.lit(1))), F.lit(0))),
        figure("master_rows", "actual", master, rows),
        figure("points_total", "expected", master, F.coalesce(F.sum("points"), F.lit(0))),
        figure("points_total", "actual", points, F.coalesce(F.sum("total_points"), F.lit(0))),
        figure("entries_total", "expected", master, F.count("athlete_id")),
        figure("entries_total", "actual", by_age, F.coalesce(F.sum("total_athletes"), F.lit(0))),
    ]
    stacked = figures[0]
    for part in figures[1:]:
        stacked = stacked.unionByName(part)
    out = stacked.groupBy("check_name").agg(
        F.sum(F.when(F.col("side") == "expected", F.col("value"))).cast("bigint").alias("expected"),
        F.sum(F.when(F.col("side") == "actual", F.col("value"))).cast("bigint").alias("actual"),
    )
    return out.withColumn("ok", F.col("expected") == F.col("actual"))


def publish_master_partitioned(spark: SparkSession, master: DataFrame, path: str) -> DataFrame:
    """Writes the master table with one folder per Games year and reads it back.

    A ``rebalance`` hint clusters rows by year before the write, so each task
    writes few folders, while adaptive execution still splits a year that
    holds a large share of the rows into several tasks.  A per-year report
    then reads only its folder.  Reading back with the declared schema keeps
    ``games_year`` an integer and NULL as NULL.
    """
    clustered = master.hint("rebalance", "games_year")
    files.write_parquet(clustered, path, partition_by=["games_year"])
    back = spark.read.schema(schemas.MASTER).parquet(path)
    return back.select(*schemas.MASTER.fieldNames())


def master_from_clean_views(spark: SparkSession, root: str) -> DataFrame:
    """Runs the stored master query over the published clean tables registered as views."""
    read_layer(spark, root, CLEAN, "athletes_clean").createOrReplaceTempView("athletes_clean")
    read_layer(spark, root, CLEAN, "results_clean").createOrReplaceTempView("results_clean")
    return spark.sql(stored_query("master_from_clean"))
