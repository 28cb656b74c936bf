"""Reports on small hand-built master rows with literal expected values.

All rows are made up for these tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from podiumkit import schemas
from podiumkit.operators import analytics, reports


def master_rows(spark, rows):
    """Master rows from (games_year, age_group, country, discipline, medal, athlete_id, height_cm, weight_kg)."""
    df = spark.createDataFrame(
        rows,
        "games_year int, age_group string, country string, discipline string, medal string, "
        "athlete_id bigint, height_cm int, weight_kg int",
    )
    points = F.when(F.col("medal") == "gold", 3).when(F.col("medal") == "silver", 2).otherwise(0).cast("bigint")
    flag = F.when(points > 0, "Medalist").otherwise("non-Medalist")
    filled = df.select("*", points.alias("points"), flag.alias("performance_result"))
    cols = []
    for field in schemas.MASTER.fields:
        if field.name in filled.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return filled.select(*cols)


def test_podium_rate_counts_entries_with_an_id_and_medals(spark):
    rows = [(2000, "20-29", "AAA", "Rowing", m, i, None, None) for i, m in enumerate(["gold", None, None, None])]
    got = reports.podium_rate_by_age(master_rows(spark, rows)).collect()
    assert [(r.total_athletes, r.podium_appearances, r.appearance_pct) for r in got] == [(4, 1, 25.0)]


def test_podium_rate_can_exceed_100_and_is_null_without_ids(spark):
    rows = [
        (2000, "20-29", "AAA", "Rowing", "gold", 1, None, None),
        (2000, "20-29", "AAA", "Rowing", "silver", None, None, None),
        (2004, "20-29", "AAA", "Rowing", "gold", None, None, None),
    ]
    got = {r.games_year: r for r in reports.podium_rate_by_age(master_rows(spark, rows)).collect()}
    assert (got[2000].total_athletes, got[2000].podium_appearances, got[2000].appearance_pct) == (1, 2, 200.0)
    assert (got[2004].total_athletes, got[2004].appearance_pct) == (0, None)


def test_physique_mean_and_sample_deviation(spark):
    rows = [
        (2000, "20-29", "AAA", "Rowing", None, 1, 170, 70),
        (2000, "20-29", "AAA", "Rowing", None, 2, 180, None),
        (2000, "20-29", "AAA", "Rowing", None, 3, None, None),
        (2000, "20-29", "AAA", "Judo", None, 4, 175, None),
    ]
    got = {r.discipline: r for r in reports.physical_stats(master_rows(spark, rows)).collect()}
    rowing, judo = got["Rowing"], got["Judo"]
    assert (rowing.height_mean, rowing.height_std) == (175.0, 7.07)
    assert (rowing.weight_mean, rowing.weight_std) == (70.0, None)
    assert (judo.height_mean, judo.height_std, judo.weight_mean) == (175.0, None, None)


def test_pivot_tells_zero_medals_from_no_entries(spark):
    rows = [
        (2022, "20-29", "AAA", "Rowing", "gold", 1, None, None),
        (2022, "30-39", "AAA", "Rowing", None, 2, None, None),
        (2022, "20-29", "BBB", "Rowing", "gold", 3, None, None),
    ]
    podium = reports.podium_rate_by_country(master_rows(spark, rows))
    got = {r.country: r for r in reports.pivot_medals(podium).collect()}
    assert got["AAA"]["20-29"] == 1 and got["AAA"]["30-39"] == 0 and got["AAA"]["40-49"] is None
    assert got["BBB"]["30-39"] is None


def test_null_group_keys_are_kept_or_dropped_on_request(spark):
    rows = [(None, "Unknown", None, None, "gold", 1, None, None), (2000, "20-29", "AAA", "Rowing", None, 2, None, None)]
    master = master_rows(spark, rows)
    assert reports.year_total_points(master).count() == 2
    assert reports.year_total_points(master, drop_null_keys=True).count() == 1


def test_career_summary_counts_distinct_disciplines(spark):
    rows = [
        (2000, "20-29", "AAA", "Rowing", "gold", 7, None, None),
        (2004, "20-29", "AAA", "Rowing", None, 7, None, None),
        (2008, "30-39", "AAA", None, "silver", 7, None, None),
        (2008, "30-39", "AAA", "Judo", None, None, None, None),
    ]
    got = analytics.athlete_career_summary(master_rows(spark, rows)).collect()
    assert [(r.athlete_id, r.entries, r.medals, r.total_points, r.first_games_year, r.last_games_year, r.disciplines)
            for r in got] == [(7, 3, 2, 5, 2000, 2008, 1)]
