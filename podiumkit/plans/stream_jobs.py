"""Runnable live-feed jobs: each replays the feed of a data folder through the streams.

A job runs the ingest with an available-now trigger, which processes every
feed file that has landed and stops, then runs its report stream the same
way and returns the report's final rows.  Checkpoints, the results and late
tables and the report outputs live in a fresh folder under the shared
``spark.checkpoint.dir``; given the folder of an earlier run, a job resumes from
its checkpoints instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from podiumkit.operators import reports
from podiumkit.operators.cleaning import clean_athletes, clean_results
from podiumkit.operators.master import build_master
from podiumkit.plans.jobs import FEED, bios, results
from podiumkit.session import checkpoint_root, run_folder
from podiumkit.sources import catalog, files
from podiumkit.streaming import feed as ingest
from podiumkit.streaming import live


# Catalog database of the tables that live reports join to.
LIVE_DATABASE = "podiumkit_live"


class LiveFolder:
    """Paths of one deployment of the live feed under a root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.results = f"{self.root}/results"
        self.late = f"{self.root}/late"
        self.athletes = f"{self.root}/clean/athletes_clean"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def output(self, name: str) -> str:
        return f"{self.root}/reports/{name}"


def _feed_stream_of(spark: SparkSession, data_dir: str):
    """The feed of a data folder as a stream: its folder of files, or the single feed file."""
    table = files.table_path(data_dir, FEED)
    if ingest.is_folder(spark, table):
        return ingest.read_feed_stream(spark, table)
    return ingest.read_feed_stream(spark, data_dir, file_glob=f"{FEED}.parquet")


def run_ingest(spark: SparkSession, data_dir: str, folder: LiveFolder) -> None:
    """Feeds every landed feed file of ``data_dir`` through the ingest and waits for it."""
    stream = _feed_stream_of(spark, data_dir)
    query = ingest.ingest_feed(stream, folder.results, folder.late, folder.checkpoint("ingest"))
    query.awaitTermination()


def publish_athletes(spark: SparkSession, data_dir: str, folder: LiveFolder) -> DataFrame:
    """Publishes the cleaned athletes the live reports join to, bucketed by id, and returns the table.

    Every micro-batch of a live report joins to this table; bucketing it by
    ``athlete_id`` into as many buckets as the session's shuffle partitions
    means a micro-batch shuffles only its own rows, never the athletes.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = "athletes_" + hashlib.sha1(folder.root.encode("utf-8")).hexdigest()[:12]
    return catalog.save_bucketed_table(
        clean_athletes(bios(spark, data_dir)),
        table,
        LIVE_DATABASE,
        "athlete_id",
        buckets,
        folder.athletes,
        f"{checkpoint_root(spark)}/podiumkit/catalog/{LIVE_DATABASE}.db",
    )


def results_stream(spark: SparkSession, folder: LiveFolder) -> DataFrame:
    """The ingest's results table as a stream of its new batch folders."""
    return ingest.stream_table(spark, folder.results, ingest.RESULTS_TABLE)


def arrivals_stream(spark: SparkSession, folder: LiveFolder) -> DataFrame:
    """Changes to messages, on time and late alike, as a stream."""
    columns = ["sent_at", "arrived_at", "change"]
    late = ingest.stream_table(spark, folder.late, ingest.LATE_TABLE)
    return results_stream(spark, folder).select(*columns).unionByName(late.select(*columns))


def _trigger(writer, processing_time: str | None):
    """Available-now (process what has landed, then stop) or a processing-time trigger."""
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)


def start_append_report(df: DataFrame, folder: LiveFolder, name: str, processing_time: str | None = None):
    """Starts an append-mode report into a Parquet sink; Spark's sink log makes it exactly once."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", folder.output(name))
        .option("checkpointLocation", folder.checkpoint(name))
    )
    return _trigger(writer, processing_time).start()


def start_complete_report(df: DataFrame, folder: LiveFolder, name: str, finish=None, processing_time: str | None = None):
    """Starts a complete-mode report; every micro-batch replaces the report table.

    ``finish`` turns the complete aggregate into the published table, for
    instance by adding archive totals.
    """
    path = folder.output(name)

    def replace(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(path)

    writer = (
        df.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", folder.checkpoint(name))
    )
    return _trigger(writer, processing_time).start()


def run_append_report(df: DataFrame, folder: LiveFolder, name: str) -> DataFrame:
    """Runs an append-mode report over what has landed and returns the sink's rows that stand."""
    start_append_report(df, folder, name).awaitTermination()
    return ingest.without_withdrawn(df.sparkSession.read.parquet(folder.output(name)))


def run_complete_report(df: DataFrame, folder: LiveFolder, name: str, finish=None) -> DataFrame:
    """Runs a complete-mode report over what has landed and returns the report table."""
    start_complete_report(df, folder, name, finish).awaitTermination()
    return df.sparkSession.read.parquet(folder.output(name))


def start_live_feed(
    spark: SparkSession,
    landing: str,
    root: str,
    athletes_clean: DataFrame,
    archive_points: DataFrame | None = None,
    processing_time: str = "1 minute",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    archive_medals: DataFrame | None = None,
) -> dict:
    """Starts the ingest and every live report as concurrent streaming queries.

    ``landing`` is the folder the feed files land in, ``root`` the shared
    folder of this deployment (tables, reports and checkpoints), and
    ``athletes_clean`` the published cleaned athletes the reports join to.
    With ``archive_points`` (the published points report of the archive)
    the live points report adds the archive's totals; with ``archive_medals``
    the live medal table adds the archive's medals.  Restarting with the
    same ``root`` resumes every query from its checkpoint.  Returns the
    running queries by name.
    """
    folder = LiveFolder(root)
    feed_stream = ingest.read_feed_stream(spark, landing, file_glob, max_files_per_trigger)
    queries = {
        "ingest": ingest.ingest_feed(
            feed_stream,
            folder.results,
            folder.late,
            folder.checkpoint("ingest"),
            available_now=False,
            processing_time=processing_time,
        )
    }
    results_now = results_stream(spark, folder)
    enriched = live.enrich(results_now, athletes_clean)
    queries["master_enrich"] = start_append_report(enriched, folder, "master_enrich", processing_time)
    queries["unattributed"] = start_append_report(
        live.unattributed(results_now, athletes_clean), folder, "unattributed", processing_time
    )
    queries["medals_per_hour"] = start_complete_report(
        live.medals_per_hour(results_now), folder, "medals_per_hour", live.with_final_hours, processing_time
    )
    queries["podium_rate_by_discipline"] = start_complete_report(
        live.podium_rate_by_discipline(enriched), folder, "podium_rate_by_discipline", None, processing_time
    )
    queries["deliveries"] = start_complete_report(
        live.deliveries_per_hour(ingest.read_feed_stream(spark, landing, file_glob, max_files_per_trigger)),
        folder,
        "deliveries",
        None,
        processing_time,
    )
    queries["arrivals"] = start_complete_report(
        live.arrivals_per_hour(arrivals_stream(spark, folder)), folder, "arrivals", None, processing_time
    )
    queries["medal_breakdown_by_country"] = start_complete_report(
        live.medal_breakdown_by_country(enriched),
        folder,
        "medal_breakdown_by_country",
        None if archive_medals is None else lambda batch: live.combine_medal_breakdown(archive_medals, batch),
        processing_time,
    )
    if archive_points is not None:
        queries["year_total_points"] = start_complete_report(
            live.live_year_points(enriched),
            folder,
            "year_total_points",
            lambda batch: live.combine_year_points(archive_points, batch),
            processing_time,
        )
    return queries


def stream_clean_feed(spark: SparkSession, data_dir: str, folder: LiveFolder | None = None) -> DataFrame:
    """One cleaned row per on-time feed message, redelivered copies removed."""
    folder = folder or LiveFolder(run_folder(spark, "stream_clean_feed"))
    run_ingest(spark, data_dir, folder)
    return ingest.read_table(spark, folder.results, ingest.RESULTS_TABLE).select(*ingest.CLEAN_FEED_COLUMNS)


def stream_late_messages(spark: SparkSession, data_dir: str, folder: LiveFolder | None = None) -> DataFrame:
    """Messages that arrived more than an hour after they were sent, with their delay."""
    folder = folder or LiveFolder(run_folder(spark, "stream_late_messages"))
    run_ingest(spark, data_dir, folder)
    return ingest.read_table(spark, folder.late, ingest.LATE_TABLE)


def stream_master_enrich(spark: SparkSession, data_dir: str, folder: LiveFolder | None = None) -> DataFrame:
    """On-time feed results with the athlete's physique, birth data, age group and BMI."""
    folder = folder or LiveFolder(run_folder(spark, "stream_master_enrich"))
    run_ingest(spark, data_dir, folder)
    athletes = publish_athletes(spark, data_dir, folder)
    out = run_append_report(live.enrich(results_stream(spark, folder), athletes), folder, "master_enrich")
    return out.select(*live.ENRICHED_COLUMNS)


def stream_unattributed_messages(spark: SparkSession, data_dir: str, folder: LiveFolder | None = None) -> DataFrame:
    """On-time feed results that no known athlete claims, for the results desk."""
    folder = folder or LiveFolder(run_folder(spark, "stream_unattributed_messages"))
    run_ingest(spark, data_dir, folder)
    athletes = publish_athletes(spark, data_dir, folder)
    out = run_append_report(live.unattributed(results_stream(spark, folder), athletes), folder, "unattributed")
    return out.select("msg_id", "sent_at", "athlete_id", "as_name", "reason")


def stream_medals_per_hour(spark: SparkSession, data_dir: str, folder: LiveFolder | None = None) -> DataFrame:
    """Messages, medals and points per hour of sending.

    The live table says of each hour whether it is final; at the end of a replay
    no further message can come, so all hours are returned.
    """
    folder = folder or LiveFolder(run_folder(spark, "stream_medals_per_hour"))
    run_ingest(spark, data_dir, folder)
    hours = live.medals_per_hour(results_stream(spark, folder))
    return run_complete_report(hours, folder, "medals_per_hour", live.with_final_hours).drop("final")


def stream_feed_health_by_hour(spark: SparkSession, data_dir: str, folder: LiveFolder | None = None) -> DataFrame:
    """Deliveries, first arrivals, redeliveries, late and early arrivals per hour, kept live.

    Two hourly counts: deliveries from the raw feed by landing hour, and first
    arrivals from the ingest's on-time and late tables by arrival hour.
    """
    folder = folder or LiveFolder(run_folder(spark, "stream_feed_health_by_hour"))
    run_ingest(spark, data_dir, folder)
    deliveries = run_complete_report(live.deliveries_per_hour(_feed_stream_of(spark, data_dir)), folder, "deliveries")
    arrivals = run_complete_report(live.arrivals_per_hour(arrivals_stream(spark, folder)), folder, "arrivals")
    return live.feed_health(deliveries, arrivals)


def stream_medal_breakdown_by_country(spark: SparkSession, data_dir: str, folder: LiveFolder | None = None) -> DataFrame:
    """Gold, silver and bronze per Games year and birth country over the archive plus the live feed."""
    folder = folder or LiveFolder(run_folder(spark, "stream_medal_breakdown_by_country"))
    athletes = publish_athletes(spark, data_dir, folder)
    archive_path = f"{folder.root}/archive/medal_breakdown_by_country"
    master = build_master(clean_results(results(spark, data_dir)), athletes)
    files.write_parquet(reports.medal_breakdown_by_country(master), archive_path)
    archive = spark.read.parquet(archive_path)
    run_ingest(spark, data_dir, folder)
    live_counts = live.medal_breakdown_by_country(live.enrich(results_stream(spark, folder), athletes))
    return run_complete_report(
        live_counts, folder, "medal_breakdown_by_country", lambda batch: live.combine_medal_breakdown(archive, batch)
    )


def stream_podium_rate_by_discipline(spark: SparkSession, data_dir: str, folder: LiveFolder | None = None) -> DataFrame:
    """Live podium rates per Games year, age group and discipline over the enriched feed."""
    folder = folder or LiveFolder(run_folder(spark, "stream_podium_rate_by_discipline"))
    run_ingest(spark, data_dir, folder)
    athletes = publish_athletes(spark, data_dir, folder)
    enriched = live.enrich(results_stream(spark, folder), athletes)
    return run_complete_report(live.podium_rate_by_discipline(enriched), folder, "podium_rate_by_discipline")


def stream_year_total_points(spark: SparkSession, data_dir: str, folder: LiveFolder | None = None) -> DataFrame:
    """Points per Games year and age group over the archive plus the live feed."""
    folder = folder or LiveFolder(run_folder(spark, "stream_year_total_points"))
    athletes = publish_athletes(spark, data_dir, folder)
    archive_path = f"{folder.root}/archive/year_total_points"
    master = build_master(clean_results(results(spark, data_dir)), athletes)
    files.write_parquet(reports.year_total_points(master), archive_path)
    archive = spark.read.parquet(archive_path)
    run_ingest(spark, data_dir, folder)
    live_points = live.live_year_points(live.enrich(results_stream(spark, folder), athletes))
    return run_complete_report(live_points, folder, "year_total_points", lambda batch: live.combine_year_points(archive, batch))
