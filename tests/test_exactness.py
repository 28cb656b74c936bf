"""Exact rounding, clusters over long chains and messages that come again much later."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from podiumkit import schemas
from podiumkit.functions import numeric
from podiumkit.operators import analytics
from podiumkit.streaming import feed


def test_a_deviation_halfway_between_two_figures_rounds_up_in_any_row_order(spark):
    # 63 heights of 180 and one of 181 deviate by exactly 0.125.
    for seed in range(4):
        heights = [180] * 63 + [181]
        random.Random(seed).shuffle(heights)
        df = spark.createDataFrame([(h,) for h in heights], "h int").coalesce(1)
        assert df.agg(numeric.rounded_deviation("h")).first()[0] == 0.13


@pytest.mark.parametrize("values, expected", [([], None), ([5], None), ([5, 5], 0.0), ([1, 2], 0.71), ([1, None, 3], 1.41)])
def test_deviation_of_few_values(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "h int")
    assert df.agg(numeric.rounded_deviation("h")).first()[0] == expected


def test_deviation_of_a_hundred_billion_values(spark):
    # Sums as a group of that size has them: each of 180 and 182 fifty billion times.
    half = 50_000_000_000
    sums = {"count": 2 * half, "sum": half * 362, "squares": half * (180**2 + 182**2)}
    df = spark.range(1).select(numeric.deviation_of_sums(*(F.lit(str(v)).cast("decimal(38,0)") for v in sums.values())).alias("d"))
    assert df.first()[0] == 1.0


def test_deviation_of_the_largest_integers(spark):
    df = spark.createDataFrame([(2**31 - 1,), (2**31 - 1,), (2**31 - 1,), (2**31 - 3,)], "h int")
    assert df.agg(numeric.rounded_deviation("h")).first()[0] == 1.0


def test_streaks_skip_cancelled_games_and_prefer_the_earlier(spark):
    # Made-up results; no Summer Games took place between 1936 and 1948.
    years = [(1, y, 3) for y in (1932, 1936, 1948, 1956)] + [(2, 1948, 1), (2, 1952, 0), (2, 1956, 1), (3, 1932, 1), (3, 1936, 1), (3, 1952, 2), (3, 1956, 2)]
    df = spark.createDataFrame([(a, "Summer", y, p) for a, y, p in years + years], "athlete_id bigint, season string, games_year int, points int")
    got = {tuple(r) for r in analytics.medal_streaks(df).collect()}
    assert got == {(1, "Summer", 3, 1932, 1948), (3, "Summer", 2, 1932, 1936)}


def test_a_message_counts_once_however_late_its_copy_and_old_files_lose_nothing(spark, tmp_path):
    """Three runs with restarts between them: new messages, a copy ten days later, then an old file."""
    landing = str(tmp_path / "landing")
    # Made-up feed messages.
    runs = [[(1, "2028-07-20 10:00:00")], [(1, "2028-07-30 10:00:00"), (2, "2028-07-30 11:00:00")], [(3, "2028-07-15 09:00:00")]]
    for rows in runs:
        df = spark.createDataFrame(rows, "msg_id bigint, landed_at string").withColumn("landed_at", F.to_timestamp("landed_at"))
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RESULT_FEED if f.name not in df.columns]
        full = df.select("*", *missing).withColumn("sent_at", F.to_timestamp(F.lit("2028-07-15 08:30:00")))
        full.select(*schemas.RESULT_FEED.fieldNames()).coalesce(1).write.mode("append").parquet(landing)
        stream = feed.read_feed_stream(spark, landing)
        feed.ingest_feed(stream, str(tmp_path / "results"), str(tmp_path / "late"), str(tmp_path / "checkpoint")).awaitTermination()
    on_time = spark.read.parquet(str(tmp_path / "results")).select("msg_id").collect()
    late = spark.read.parquet(str(tmp_path / "late")).select("msg_id").collect()
    assert sorted(r.msg_id for r in on_time + late) == [1, 2, 3]
