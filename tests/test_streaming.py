"""The live-feed streams: final results, restarts and redelivered copies."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowcheck import assert_matches_sql, bag, duck
from podiumkit import schemas
from podiumkit.operators import analytics_sql, reports
from podiumkit.plans import jobs, stream_jobs
from podiumkit.streaming import feed, feed_sql, live

STREAM_CASES = {
    "stream_clean_feed": (stream_jobs.stream_clean_feed, feed_sql.STREAM_CLEAN_FEED),
    "stream_late_messages": (stream_jobs.stream_late_messages, feed_sql.STREAM_LATE_MESSAGES),
    "stream_medals_per_hour": (stream_jobs.stream_medals_per_hour, feed_sql.STREAM_MEDALS_PER_HOUR),
    "stream_master_enrich": (stream_jobs.stream_master_enrich, feed_sql.STREAM_MASTER_ENRICH),
    "stream_podium_rate_by_discipline": (
        stream_jobs.stream_podium_rate_by_discipline,
        feed_sql.STREAM_PODIUM_RATE_BY_DISCIPLINE,
    ),
    "stream_unattributed_messages": (stream_jobs.stream_unattributed_messages, feed_sql.STREAM_UNATTRIBUTED_MESSAGES),
    "stream_year_total_points": (stream_jobs.stream_year_total_points, feed_sql.STREAM_YEAR_TOTAL_POINTS),
    "stream_feed_health_by_hour": (stream_jobs.stream_feed_health_by_hour, analytics_sql.FEED_HEALTH_BY_HOUR),
    "stream_medal_breakdown_by_country": (
        stream_jobs.stream_medal_breakdown_by_country,
        feed_sql.STREAM_MEDAL_BREAKDOWN_BY_COUNTRY,
    ),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_final_results_match_sql(spark, small, name):
    job, sql = STREAM_CASES[name]
    assert_matches_sql(job(spark, small), sql, small)


def test_ingest_resumes_without_losing_or_repeating(spark, odd):
    """The feed lands in four files; the ingest stops after two and resumes on the rest."""
    raw = spark.read.schema(schemas.RESULT_FEED).parquet(os.path.join(odd, "result_feed.parquet"))
    ordered = raw.withColumn("part", F.ntile(4).over(Window.orderBy("landed_at", "msg_id")))
    work = tempfile.mkdtemp(prefix="podiumkit-feed-")
    landing = os.path.join(work, "landing")
    folder = stream_jobs.LiveFolder(os.path.join(work, "live"))

    def land(part: int) -> None:
        rows = ordered.filter(F.col("part") == part).drop("part").orderBy("landed_at", "msg_id")
        rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"part={part}"))

    def run() -> None:
        stream = feed.read_feed_stream(spark, f"{landing}/part=*", max_files_per_trigger=1)
        feed.ingest_feed(stream, folder.results, folder.late, folder.checkpoint("ingest")).awaitTermination()

    land(1)
    land(2)
    run()
    first = feed.read_table(spark, folder.results, feed.RESULTS_TABLE).count()
    land(3)
    land(4)
    run()
    run()
    got = feed.read_table(spark, folder.results, feed.RESULTS_TABLE).select(*feed.CLEAN_FEED_COLUMNS)
    late = feed.read_table(spark, folder.late, feed.LATE_TABLE)
    assert 0 < first < got.count()
    con = duck(odd)
    assert bag(got.collect()) == bag(con.execute(feed_sql.STREAM_CLEAN_FEED).fetchall())
    assert bag(late.collect()) == bag(con.execute(feed_sql.STREAM_LATE_MESSAGES).fetchall())


def test_earliest_copy_decides_arrival_and_lateness(spark):
    # Made-up feed messages.  Message 1: a copy 10 minutes later is listed
    # first in the same batch.  Message 2: lands 61 minutes after sending.
    # Message 3: a reset sender clock.  Message 4: lands before it was sent.
    t = dt.datetime(2028, 7, 20, 10, 0, 0)
    row = ("2028 Summer Games", "Sprint, Men", "1", "Gold", "Ana Reis", "7", "AAA", "Athletics")
    rows = [
        (1, t, t + dt.timedelta(minutes=70), *row),
        (1, t, t + dt.timedelta(minutes=50), *row),
        (1, t, t + dt.timedelta(minutes=50), *row),
        (2, t, t + dt.timedelta(minutes=61), *row),
        (3, dt.datetime(2000, 1, 1), t, *row),
        (4, t, t - dt.timedelta(seconds=20), *row),
    ]
    work = tempfile.mkdtemp(prefix="podiumkit-feed-")
    landing = os.path.join(work, "landing")
    spark.createDataFrame(rows, schemas.RESULT_FEED).coalesce(1).write.parquet(landing)
    folder = stream_jobs.LiveFolder(os.path.join(work, "live"))
    stream = feed.read_feed_stream(spark, landing)
    feed.ingest_feed(stream, folder.results, folder.late, folder.checkpoint("ingest")).awaitTermination()
    on_time = {r.msg_id: r for r in feed.read_table(spark, folder.results, feed.RESULTS_TABLE).collect()}
    late = {r.msg_id: r for r in feed.read_table(spark, folder.late, feed.LATE_TABLE).collect()}
    assert sorted(on_time) == [1, 4]
    assert on_time[1].arrived_at == t + dt.timedelta(minutes=50)
    assert on_time[1].points == 3 and on_time[1].athlete_id == 7
    assert sorted(late) == [2, 3]
    assert late[2].delay_seconds == 61 * 60


def test_a_storm_of_copies_collapses_before_the_shuffle(spark):
    # Made-up feed: one message delivered 3,000 times across six files, next to ordinary messages.
    t = dt.datetime(2028, 7, 21, 9, 0, 0)
    row = ("2028 Summer Games", "Relay, Women", "2", "silver", "Bo Yu", "8", "BBB", "Rowing")
    storm = [(99, t, t + dt.timedelta(seconds=i % 900), *row) for i in range(3000)]
    others = [(i, t, t + dt.timedelta(seconds=i), *row) for i in range(1, 50)]
    work = tempfile.mkdtemp(prefix="podiumkit-feed-")
    landing = os.path.join(work, "landing")
    spark.createDataFrame(storm + others, schemas.RESULT_FEED).repartition(6).write.parquet(landing)
    folder = stream_jobs.LiveFolder(os.path.join(work, "live"))
    stream = feed.read_feed_stream(spark, landing)
    feed.ingest_feed(stream, folder.results, folder.late, folder.checkpoint("ingest")).awaitTermination()
    rows = {r.msg_id: r for r in feed.read_table(spark, folder.results, feed.RESULTS_TABLE).collect()}
    assert len(rows) == 50
    assert rows[99].arrived_at == t


def test_hourly_windows_are_emitted_once_across_restarts(spark, odd):
    """The feed lands in three parts; ingest and the hourly report run after each part."""
    raw = spark.read.schema(schemas.RESULT_FEED).parquet(os.path.join(odd, "result_feed.parquet"))
    ordered = raw.withColumn("part", F.ntile(3).over(Window.orderBy("landed_at", "msg_id")))
    work = tempfile.mkdtemp(prefix="podiumkit-feed-")
    landing = os.path.join(work, "landing")
    folder = stream_jobs.LiveFolder(os.path.join(work, "live"))
    emitted_per_run = []
    for part in (1, 2, 3):
        rows = ordered.filter(F.col("part") == part).drop("part").orderBy("landed_at", "msg_id")
        rows.coalesce(1).write.parquet(os.path.join(landing, f"part={part}"))
        stream = feed.read_feed_stream(spark, f"{landing}/part=*", max_files_per_trigger=1)
        feed.ingest_feed(stream, folder.results, folder.late, folder.checkpoint("ingest")).awaitTermination()
        report = live.medals_per_hour(feed.stream_table(spark, folder.results, feed.RESULTS_TABLE))
        table = stream_jobs.run_complete_report(report, folder, "medals_per_hour", live.with_final_hours)
        emitted_per_run.append({tuple(r) for r in table.filter("final").drop("final").collect()})
    assert 0 < len(emitted_per_run[0]) < len(emitted_per_run[1]) < len(emitted_per_run[2])
    # A window that was called final never changes, and only the newest are still open.
    assert emitted_per_run[0] < emitted_per_run[1] < emitted_per_run[2]
    emitted = spark.read.parquet(folder.output("medals_per_hour"))
    starts = [r.window_start for r in emitted.collect()]
    assert len(starts) == len(set(starts)) and emitted.filter("NOT final").count() <= 3
    want = bag(duck(odd).execute(feed_sql.STREAM_MEDALS_PER_HOUR).fetchall())
    assert bag(emitted.drop("final").collect()) == want


def test_an_earlier_copy_that_lands_later_corrects_every_report(spark, small, tmp_path):
    """Copies land in the wrong order over three runs; after each, all reports are right for what has landed."""
    # Made-up feed messages of (id, sent, landed, medal, discipline, athlete).
    runs = [
        [(1, "10:00", "12:00", "Gold", "Row", "1"), (2, "10:00", "10:30", None, "Row", "2"), (3, "10:00", "10:20", "Gold", "Row", "n/a")],
        [(1, "10:00", "10:10", "Silver", "Row", "1"), (2, "10:00", "10:20", "Bronze", "Ski", "3"), (3, "10:00", "10:40", None, "Ski", "1")],
        # A sender's clock is a day ahead; then an hour before all others comes in, and a first copy that was late.
        [(4, "34:00", "10:05", "Gold", "Row", "2"), (5, "08:30", "09:10", "Gold", "Row", "2"), (2, "08:00", "10:15", "Gold", "Row", "1")],
    ]
    day = dt.datetime(2028, 7, 20)
    at = lambda text: day + dt.timedelta(hours=int(text[:2]), minutes=int(text[3:]))
    folder = str(tmp_path)
    for table in ("athlete_bios", "event_results"):
        spark.read.parquet(os.path.join(small, f"{table}.parquet")).limit(300).write.parquet(f"{folder}/{table}.parquet")
    live_folders = {name: stream_jobs.LiveFolder(f"{folder}/live/{name}") for name in STREAM_CASES}
    for rows in runs:
        messages = [
            (i, at(sent), at(landed), "2028 Summer Games", "Eight, Men", "1", medal, "A B", athlete, "AAA", discipline)
            for i, sent, landed, medal, discipline, athlete in rows
        ]
        spark.createDataFrame(messages, schemas.RESULT_FEED).coalesce(1).write.mode("append").parquet(f"{folder}/result_feed.parquet")
        for name, (job, sql) in STREAM_CASES.items():
            got = job(spark, folder, live_folders[name])
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for table in ("athlete_bios", "event_results", "result_feed"):
                con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet/*.parquet')")
            assert bag(got.collect()) == bag(con.execute(sql).fetchall()), (name, rows)


def test_live_deployment_runs_every_report_concurrently(spark, small):
    """Feed files land while the queries run on processing-time triggers; reports catch up."""
    raw = spark.read.schema(schemas.RESULT_FEED).parquet(os.path.join(small, "result_feed.parquet"))
    ordered = raw.withColumn("part", F.ntile(2).over(Window.orderBy("landed_at", "msg_id")))
    work = tempfile.mkdtemp(prefix="podiumkit-live-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    athletes = jobs.athletes_clean_of(spark, small)
    archive = reports.year_total_points(jobs.master_of(spark, small))
    medals = reports.medal_breakdown_by_country(jobs.master_of(spark, small))
    queries = stream_jobs.start_live_feed(
        spark, os.path.join(landing, "part*"), os.path.join(work, "live"), athletes, archive, processing_time="1 second",
        archive_medals=medals,
    )
    try:
        for part in (1, 2):
            rows = ordered.filter(F.col("part") == part).drop("part")
            rows.coalesce(1).write.parquet(os.path.join(landing, f"part{part}"))
            for name in ("ingest", "master_enrich", "unattributed", "medals_per_hour",
                         "podium_rate_by_discipline", "year_total_points", "deliveries", "arrivals",
                         "medal_breakdown_by_country"):
                queries[name].processAllAvailable()
    finally:
        for query in queries.values():
            query.stop()
    folder = stream_jobs.LiveFolder(os.path.join(work, "live"))
    con = duck(small)
    clean = feed.read_table(spark, folder.results, feed.RESULTS_TABLE).select(*feed.CLEAN_FEED_COLUMNS)
    assert bag(clean.collect()) == bag(con.execute(feed_sql.STREAM_CLEAN_FEED).fetchall())
    enriched = spark.read.parquet(folder.output("master_enrich")).select(*live.ENRICHED_COLUMNS)
    assert bag(enriched.collect()) == bag(con.execute(feed_sql.STREAM_MASTER_ENRICH).fetchall())
    rates = spark.read.parquet(folder.output("podium_rate_by_discipline"))
    assert bag(rates.collect()) == bag(con.execute(feed_sql.STREAM_PODIUM_RATE_BY_DISCIPLINE).fetchall())
    points = spark.read.parquet(folder.output("year_total_points"))
    assert bag(points.collect()) == bag(con.execute(feed_sql.STREAM_YEAR_TOTAL_POINTS).fetchall())
    table = spark.read.parquet(folder.output("medal_breakdown_by_country"))
    assert bag(table.collect()) == bag(con.execute(feed_sql.STREAM_MEDAL_BREAKDOWN_BY_COUNTRY).fetchall())


def test_live_join_shuffles_only_the_micro_batch(spark, small):
    """With the athletes too big to broadcast, the bucketed table is read without an exchange."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folder = stream_jobs.LiveFolder(os.path.join(tempfile.mkdtemp(prefix="podiumkit-live-"), "live"))
        stream_jobs.run_ingest(spark, small, folder)
        athletes = stream_jobs.publish_athletes(spark, small, folder)
        query = stream_jobs.start_append_report(
            live.enrich(stream_jobs.results_stream(spark, folder), athletes), folder, "master_enrich"
        )
        query.awaitTermination()
        plan = query._jsq.explainInternal(False)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    athlete_scan = [line for line in plan.splitlines() if "athletes_" in line and "FileScan" in line]
    assert athlete_scan and "Bucketed: true" in athlete_scan[0]
    athlete_key = re.search(r"\[(athlete_id#\d+L)", athlete_scan[0]).group(1)
    exchanged = set(re.findall(r"Exchange hashpartitioning\((athlete_id#\d+L)", plan))
    assert exchanged and athlete_key not in exchanged


def test_a_feed_held_as_a_folder_of_files_is_read_too(spark, small):
    work = tempfile.mkdtemp(prefix="podiumkit-folder-")
    for table in ("athlete_bios", "event_results", "result_feed"):
        raw = spark.read.parquet(os.path.join(small, f"{table}.parquet"))
        raw.repartition(3).write.parquet(os.path.join(work, f"{table}.parquet"))
    got = stream_jobs.stream_clean_feed(spark, work)
    assert_matches_sql(got, feed_sql.STREAM_CLEAN_FEED, small)


def test_feed_health_hours_are_emitted_by_the_streams(spark, small):
    """Most hours come out of the watermarked streams; only the newest are closed afterwards."""
    stream_jobs.stream_feed_health_by_hour(spark, small).count()
    runs = os.path.join(spark.conf.get("spark.checkpoint.dir"), "podiumkit", "stream_feed_health_by_hour")
    latest = max((os.path.join(runs, d) for d in os.listdir(runs)), key=os.path.getmtime)
    folder = stream_jobs.LiveFolder(latest)
    emitted = spark.read.parquet(folder.output("deliveries")).count()
    total = duck(small).execute(analytics_sql.FEED_HEALTH_BY_HOUR).fetchall()
    assert emitted >= len(total) - 3 and emitted > 0
