"""Runnable jobs for the time after the Games: the feed joins the archive, and the layers follow.

The published layers are updated in place.  New results are cleaned, joined and
appended, and a report is computed anew only for the Games years that they belong
to.  The archive table is extended last, so a run that fails half-way leaves fewer
rows there than in the clean layer; the next run sees this and publishes the
layers anew from the archive before it goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumkit.operators import archive
from podiumkit.operators.cleaning import clean_results
from podiumkit.operators.master import build_master
from podiumkit.plans import jobs, pipeline
from podiumkit.plans.jobs import published, stored_report
from podiumkit.session import run_folder
from podiumkit.sources import files

ARCHIVE, ARCHIVE_TABLE = "archive", "event_results"


def feed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """All messages of the live feed, redelivered copies included."""
    return files.read_result_feed(spark, files.table_path(data_dir, jobs.FEED))


def archive_feed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical results with those of the live feed that they lack, published as the new archive."""
    extended = archive.extended_archive(jobs.results(spark, data_dir), feed_of(spark, data_dir))
    return published(spark, data_dir, ARCHIVE, ARCHIVE_TABLE, extended)


def update_layers(spark: SparkSession, bios: DataFrame, feed: DataFrame, root: str) -> None:
    """Brings the layers under ``root`` and their archive up to date with a feed.

    Does nothing for a feed that the archive already holds.  Any failed write
    fails the run.
    """
    archive_path = pipeline.layer_path(root, ARCHIVE, ARCHIVE_TABLE)
    known = files.read_event_results(spark, archive_path)
    if pipeline.read_layer(spark, root, pipeline.CLEAN, "results_clean").count() != known.count():
        pipeline.run_pipeline(spark, bios, known, root)
    added = stored_report(spark, "feed_additions", archive.new_results(known, feed))
    if not added.take(1):
        return
    append = lambda df, layer, name: df.write.mode("append").parquet(pipeline.layer_path(root, layer, name))
    results = clean_results(added)
    append(results, pipeline.CLEAN, "results_clean")
    append(build_master(results, pipeline.read_layer(spark, root, pipeline.CLEAN, "athletes_clean")), pipeline.TRANSFORMED, "master")
    refresh_reports(spark, root, [row[0] for row in results.select("games_year").distinct().collect()])
    append(added, ARCHIVE, ARCHIVE_TABLE)


def refresh_reports(spark: SparkSession, root: str, years: list[int | None]) -> None:
    """Computes the rows of the given Games years anew in every published report; other years keep theirs."""
    year = F.col("games_year")
    affected = F.coalesce(year.isin([y for y in years if y is not None]), F.lit(None in years))
    master = pipeline.read_layer(spark, root, pipeline.TRANSFORMED, "master").filter(affected)
    for name, report in pipeline.REPORTS.items():
        before = pipeline.read_layer(spark, root, pipeline.TRANSFORMED, name)
        # Stored first, because the report replaces the table that it reads.
        after = stored_report(spark, name, before.filter(~affected).unionByName(report(master)))
        pipeline.publish({name: after}, root, pipeline.TRANSFORMED)


def update_layers_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes all layers, brings them up to date with the feed, and returns each table's rows before and after."""
    root = run_folder(spark, "update_layers_with_feed")
    bios, results = jobs.bios(spark, data_dir), jobs.results(spark, data_dir)
    pipeline.publish({ARCHIVE_TABLE: results}, root, ARCHIVE)
    before = stored_report(spark, "rows_before", pipeline.run_pipeline(spark, bios, results, root))
    update_layers(spark, bios, feed_of(spark, data_dir), root)
    after = pipeline.published_counts(spark, root)
    return before.withColumnRenamed("row_count", "rows_before").join(
        after.withColumnRenamed("row_count", "rows_after"), ["layer", "table_name"]
    )
