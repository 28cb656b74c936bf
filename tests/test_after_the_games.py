"""Medal tables, forecasts, the extended archive and updated layers: literal cases and laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from podiumkit import schemas
from podiumkit.operators import analytics, archive, quality, teams
from podiumkit.plans import archive_jobs, jobs, pipeline
from rowcheck import bag


def raw_results(spark, rows):
    """Raw results of (games, event, medal, team, discipline); other columns NULL."""
    return spark.createDataFrame([(g, e, None, m, None, None, n, d) for g, e, m, n, d in rows], schemas.EVENT_RESULTS)


def test_a_team_medal_counts_once_and_equal_teams_share_a_rank(spark):
    games = "2020-21 Summer Games"
    rows = [(games, "Eight, Men", medal, "AAA", "Row") for medal in ("Gold", " gold", "GOLD\t")]
    rows += [(games, "Four, Men", "Gold", "BBB", "Row"), (games, "Four, Men", "Bronze", "CCC", "Row")]
    rows += [(games, "Four, Men", "Silver", None, "Row"), (games, "Four, Men", None, "DDD", "Row"), (None, "X", "gold", "AAA", None)]
    got = {tuple(r) for r in teams.team_medal_table(raw_results(spark, rows)).collect()}
    assert got == {
        (2020, "Summer", "AAA", 1, 0, 0, 1, 1), (2020, "Summer", "BBB", 1, 0, 0, 1, 1), (2020, "Summer", "CCC", 0, 0, 1, 1, 3),
        (None, None, "AAA", 1, 0, 0, 1, 1),
    }


def test_forecasts_rest_on_earlier_games_only(spark, small):
    table = teams.team_medal_table(jobs.results(spark, small)).persist()
    year = 1988
    later = F.when(F.col("games_year") >= year, F.col("total_medals") * 7 + 3).otherwise(F.col("total_medals"))
    before = teams.medal_forecast(table).filter(F.col("games_year") <= year)
    after = teams.medal_forecast(table.withColumn("total_medals", later)).filter(F.col("games_year") <= year)
    keys = ["season", "games_year", "noc", F.round("predicted_medals", 9)]
    assert bag(before.select(*keys).collect()) == bag(after.select(*keys).collect()) and before.count() > 0
    table.unpersist()


@pytest.mark.parametrize("folder", ["small", "medium", "large", "odd"])
def test_forecasts_beat_repeating_the_last_games(spark, request, folder):
    table = teams.team_medal_table(jobs.results(spark, request.getfixturevalue(folder)))
    rows = teams.medal_forecast(table).collect()
    won = {(r.season, r.games_year, r.noc): r.total_medals for r in table.collect()}
    editions = {s: sorted({y for season, y, _ in won if season == s and y}) for s in {r.season for r in rows}}
    for season, years in editions.items():
        own = [r for r in rows if r.season == season]
        assert {r.games_year for r in own} == {*years[1:], years[-1] + 4}
        assert all(r.predicted_medals >= 0 and (r.actual_medals is None) == (r.games_year > years[-1]) for r in own)
        past = [r for r in own if r.actual_medals is not None]
        last = [won.get((season, years[years.index(r.games_year) - 1], r.noc), 0) for r in past]
        assert sum((r.predicted_medals - r.actual_medals) ** 2 for r in past) <= sum((a - r.actual_medals) ** 2 for a, r in zip(last, past))


def test_clubs_share_the_medals_of_their_members(spark):
    bios = spark.createDataFrame(
        [("1", "A, X (AAA) /  B, Y (BBB) / "), (" 1", "A, X (AAA)"), ("2", "B, Y (BBB)"), ("x", "C"), ("3", None)],
        "athlete_id string, affiliations string",
    )
    results = spark.createDataFrame([(1, 3), (1, 3), (1, 0), (3, 2), (None, 1)], "athlete_id bigint, points bigint")
    got = {tuple(r) for r in teams.club_medal_table(bios, results).collect()}
    assert got == {("A, X (AAA)", 1, 1, 2, 6), ("B, Y (BBB)", 2, 1, 2, 6)}


def test_retention_counts_editions_of_the_season(spark):
    rows = [(1, 2000), (1, 2008), (1, 2008), (2, 2000), (2, 2004), (3, 2004), (None, 2012), (4, None)]
    results = spark.createDataFrame([(i, y, "Summer") for i, y in rows], "athlete_id bigint, games_year int, season string")
    got = {tuple(r)[1:] for r in analytics.athlete_retention(results).collect()}
    assert got == {(2000, 2000, 0, 2, 2, 100.0), (2000, 2004, 1, 2, 1, 50.0), (2000, 2008, 2, 2, 1, 50.0), (2004, 2004, 0, 1, 1, 100.0)}


def test_impossible_years_are_listed_once_per_result(spark):
    lives = [(1, 1990, 1980), (1, 1890, None), (1, 1890, None), (2, 2000, 2001), (3, None, None)]
    athletes = spark.createDataFrame(lives, "athlete_id bigint, born_year int, death_year int")
    results = spark.createDataFrame([(1, 2000), (1, 2000), (1, 1976), (2, 2001), (3, 1900), (2, None)], "athlete_id bigint, games_year int")
    got = {tuple(r) for r in quality.audit_chronology(athletes, results).collect()}
    assert got == {(1, "died before birth", 3), (1, "too young", 3), (1, "too old", 3), (1, "after death", 2), (2, "too young", 1)}


def message(msg_id, minute, event, medal=None):
    at = dt.datetime(2028, 7, 20, 12, minute)
    return (msg_id, at, at, "2028 Summer Games", event, "1", medal, "A", "1", "AAA", None)


def test_the_archive_takes_each_message_once(spark):
    old = raw_results(spark, [("2028 Summer Games", "Old", None, None, None), ("2028 Summer Games", "Old", None, None, None)])
    same = (9, dt.datetime(2028, 7, 20), dt.datetime(2028, 7, 20), "2028 Summer Games", "Old", None, None, None, None, None, None)
    feed = spark.createDataFrame(
        [message(1, 5, "New"), message(1, 5, "New"), message(1, 9, "Changed"), message(2, 1, "New"), message(3, 1, "new"), same],
        schemas.RESULT_FEED,
    )
    extended = archive.extended_archive(old, feed)
    assert sorted(r.event for r in extended.collect()) == ["New", "New", "Old", "Old", "new"]
    assert archive.new_results(extended, feed).count() == 0


def test_whole_archive_rows_stay_in_place_when_the_feed_is_compared(spark, small):
    """They meet the feed by a hash beforehand, so the last join reads no archive."""
    new = archive.new_results(jobs.results(spark, small), archive_jobs.feed_of(spark, small))
    assert "event_results" not in new._jdf.queryExecution().executedPlan().toString()


def test_results_of_equal_hash_are_told_apart(spark):
    """Spark's hash skips NULLs, so made-up rows with one text in different columns share theirs."""
    at = dt.datetime(2028, 7, 20)
    old = spark.createDataFrame([("x", *[None] * 7)], schemas.EVENT_RESULTS)
    feed = spark.createDataFrame([(1, at, at, None, "x", *[None] * 6), (2, at, at, "x", *[None] * 7)], schemas.RESULT_FEED)
    assert [(r.games, r.event) for r in archive.new_results(old, feed).collect()] == [(None, "x")]


def test_updated_layers_equal_a_full_run(spark, small, tmp_path):
    root, full = str(tmp_path / "layers"), str(tmp_path / "full")
    bios, results, feed = jobs.bios(spark, small), jobs.results(spark, small), archive_jobs.feed_of(spark, small)
    pipeline.publish({"event_results": results}, root, "archive")
    pipeline.run_pipeline(spark, bios, results, root)
    first, rest = feed.filter("msg_id % 3 = 0"), feed
    archive_jobs.update_layers(spark, bios, first, root)
    archive_jobs.update_layers(spark, bios, rest, root)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(root) for f in names}
    before = files()
    archive_jobs.update_layers(spark, bios, feed, root)
    assert files() == before
    pipeline.run_pipeline(spark, bios, archive.extended_archive(results, feed), full)
    for layer, name in pipeline.published_tables():
        got, want = (pipeline.read_layer(spark, at, layer, name) for at in (root, full))
        assert got.dtypes == want.dtypes and bag(got.collect()) == bag(want.collect()), name


def test_an_interrupted_update_is_made_good(spark, small, tmp_path):
    root = str(tmp_path)
    bios, results, feed = jobs.bios(spark, small), jobs.results(spark, small), archive_jobs.feed_of(spark, small)
    pipeline.publish({"event_results": results}, root, "archive")
    pipeline.run_pipeline(spark, bios, results, root)
    jobs.results_clean_of(spark, small).limit(5).write.mode("append").parquet(f"{root}/clean/results_clean")
    archive_jobs.update_layers(spark, bios, feed, root)
    archived = spark.read.parquet(f"{root}/archive/event_results").count()
    assert pipeline.read_layer(spark, root, "clean", "results_clean").count() == archived > results.count()
