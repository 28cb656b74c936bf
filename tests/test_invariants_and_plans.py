"""Laws between tables, and the shape of the physical plans.

Rows built inside the tests (names, ids, places) are made up for them.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from podiumkit import schemas
from podiumkit.operators import reports
from podiumkit.operators.cleaning import clean_athletes, clean_results, quarantine_athletes
from podiumkit.operators.master import build_master
from podiumkit.plans import jobs
from podiumkit.sources import files


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_valid_and_quarantined_rows_partition_the_input(spark, odd):
    bios = jobs.bios(spark, odd)
    kept, held = clean_athletes(bios).count(), quarantine_athletes(bios).count()
    assert kept + held == bios.count()
    assert held > 0


def test_cleaning_results_keeps_every_row(spark, odd):
    raw = jobs.results(spark, odd)
    assert clean_results(raw).count() == raw.count()


def test_points_report_adds_up_to_master(spark, small):
    master = jobs.master_of(spark, small)
    total = master.agg(F.sum("points")).first()[0]
    assert reports.year_total_points(master).agg(F.sum("total_points")).first()[0] == total


def test_unknown_age_rows_are_the_unknown_group(spark, small):
    master = jobs.master_of(spark, small)
    assert jobs.audit_unknown_age(spark, small).count() == master.filter(F.col("age_group") == "Unknown").count()


def test_left_join_keeps_row_count_when_ids_are_unique(spark):
    results = spark.createDataFrame(
        [("1", "x"), ("2", "y"), (None, "z"), ("9", "w")], "athlete_id string, as_name string"
    ).select(
        "athlete_id",
        F.lit("2022 Winter Games").alias("games"),
        F.lit("Sprint, Men").alias("event"),
        F.lit("1").alias("pos"),
        F.lit("Gold").alias("medal"),
        "as_name",
        F.lit("AAA").alias("noc"),
        F.lit("Biathlon").alias("discipline"),
    )
    bios = spark.createDataFrame(
        [("1", "A•B", "1 May 2000 in X, Y (ZZZ)", "180 cm / 81 kg"), ("2", "C", None, None)],
        "athlete_id string, used_name string, born string, measurements string",
    ).select(
        "athlete_id",
        F.lit(None).cast("string").alias("sex"),
        F.lit(None).cast("string").alias("noc"),
        "used_name",
        "born",
        F.lit(None).cast("string").alias("died"),
        "measurements",
    )
    master = build_master(clean_results(results), clean_athletes(bios))
    rows = {r.name: r for r in master.collect()}
    assert len(rows) == 4
    assert rows["x"].age == 22 and rows["x"].age_group == "20-29" and rows["x"].bmi == 25.0
    assert rows["z"].age is None and rows["z"].age_group == "Unknown"


def test_a_repeated_athlete_doubles_its_results(spark):
    results = clean_results(
        spark.createDataFrame(
            [("2022 Winter Games", "Sprint, Men", "1", "Gold", "x", "1", "A", "B")],
            "games string, event string, pos string, medal string, as_name string, athlete_id string, noc string, discipline string",
        )
    )
    bios = spark.createDataFrame(
        [("1", "A", None, None, None, None, "180 cm"), ("1", "A", None, None, None, None, "181 cm")],
        "athlete_id string, used_name string, sex string, noc string, born string, died string, measurements string",
    )
    assert build_master(results, clean_athletes(bios)).count() == 2


def test_cleaning_plans_have_no_shuffle_and_no_python(spark, small):
    bios = files.read_parquet(spark, files.table_path(small, "athlete_bios"), schemas.ATHLETE_BIOS)
    results = files.read_parquet(spark, files.table_path(small, "event_results"), schemas.EVENT_RESULTS)
    for df in (clean_athletes(bios), clean_results(results)):
        text = plan_text(df)
        assert "Exchange" not in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_reports_run_without_python_and_prune_columns(spark, small):
    df = reports.year_total_points(jobs.master_of(spark, small))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # The points report needs only the id and birth text of the biographies.
    assert "ReadSchema: struct<athlete_id:string,born:string>" in text


def test_report_results_do_not_depend_on_partitioning(spark, small):
    master = jobs.master_of(spark, small)
    a = {tuple(r) for r in reports.podium_rate_by_country(master).collect()}
    b = {tuple(r) for r in reports.podium_rate_by_country(master.repartition(3)).collect()}
    assert a == b


def test_top_countries_breaks_ties_by_code(spark):
    # Medals per country: NULL 9 (excluded), BBB 3, AAA 3; k = 1 gives AAA.
    rows = [(None, "gold")] * 9 + [("BBB", "gold")] * 3 + [("AAA", "silver")] * 3
    master = spark.createDataFrame(rows, "country string, medal string").withColumn("games_year", F.lit(2022))
    top = reports.top_countries(master, 2022, 1).collect()
    assert [(r.country, r.medals, r.rank) for r in top] == [("AAA", 3, 1)]


def test_first_rows_order_nulls_first(spark, small):
    rows = jobs.first_rows(spark, small).collect()
    assert len(rows) == 20
    assert rows[0].athlete_id is None


def test_sorted_report_puts_missing_keys_last(spark, small):
    rows = jobs.sorted_report(spark, small).orderBy("ordinal").collect()
    assert [r.ordinal for r in rows] == list(range(1, len(rows) + 1))
    years = [r.games_year for r in rows]
    known = [y for y in years if y is not None]
    assert known == sorted(known)
    assert years[-1] is None or None not in years


def test_pivot_has_every_age_group_column(spark, small):
    matrix = jobs.top_country_medal_matrix(spark, small)
    assert matrix.columns[0] == "country"
    assert len(matrix.columns) == 11


def test_published_report_replaces_earlier_output(spark, small):
    first = jobs.year_total_points(spark, small).count()
    again = jobs.year_total_points(spark, small)
    assert again.count() == first
    assert bag_of(again) == bag_of(reports.year_total_points(jobs.master_of(spark, small)))


def bag_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_the_shared_id_is_split_when_the_join_shuffles(spark, medium, tmp_path):
    """With athletes too big to broadcast, adaptive execution splits the hot id's partition.

    The results lie in several files: a partition is split between the tasks that wrote it.
    """
    folder = str(tmp_path)
    jobs.bios(spark, medium).write.parquet(f"{folder}/athlete_bios.parquet")
    jobs.results(spark, medium).repartition(8).write.parquet(f"{folder}/event_results.parquet")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.files.openCostInBytes": "128m",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df = jobs.master_of(spark, folder)
        rows = df.collect()
        plan = plan_text(df)
        assert "ShuffledHashJoin(skew=true)" in plan
        assert len(rows) == jobs.master_of(spark, medium).count()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_joins_to_athletes_never_sort_the_results(spark, small):
    """The results of a shared id are streamed past a hash table of athletes instead of sorted in memory."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.master_of, jobs.join_inner, jobs.orphan_results, jobs.gender_sex_mismatch):
            text = plan_text(job(spark, small))
            assert "ShuffledHashJoin" in text and "Sort" not in text, job.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_duplicate_rows_are_counted_after_the_shuffle(spark, small):
    text = plan_text(jobs.duplicate_result_rows(spark, small))
    assert "Aggregate" not in text[text.index("Exchange"):]


JOBS_OVER_MASTER = (
    jobs.audit_unknown_age,
    jobs.last_rows,
    jobs.age_stats_by_discipline,
    jobs.bmi_stats_by_discipline,
    lambda spark, folder: reports.podium_rate_by_discipline(jobs.master_of(spark, folder)),
    jobs.athletes_by_birth_country,
)


def test_jobs_over_the_master_table_join_without_a_sort(spark, small):
    for job in JOBS_OVER_MASTER:
        text = plan_text(job(spark, small))
        assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text, job.__name__


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonUDF", "AggregateInPandas", "WindowInPandas")


def test_no_batch_job_runs_python(spark, small):
    """Every batch job plans with built-in expressions only."""
    from podiumkit.__main__ import available_jobs
    from podiumkit.plans import stream_jobs

    batch = {name: fn for name, fn in available_jobs().items() if fn.__module__ != stream_jobs.__name__}
    assert len(batch) > 60
    for name, job in sorted(batch.items()):
        text = plan_text(job(spark, small))
        assert not any(node in text for node in PYTHON_NODES), name


def test_year_reports_push_an_implied_filter_into_the_scan(spark, small):
    text = plan_text(jobs.medals_by_country(spark, small))
    assert "StringContains(games,2022)" in text


def test_reports_used_twice_join_the_master_once(spark, small):
    for job in (jobs.sorted_report, jobs.join_semi_top, jobs.top_country_medal_matrix):
        text = plan_text(job(spark, small))
        assert "athlete_bios" not in text and "event_results" not in text
