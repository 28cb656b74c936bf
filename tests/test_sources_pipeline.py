"""Round trips of sources and sinks, and the layered batch run."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rowcheck import bag
from podiumkit import schemas
from podiumkit.operators.columns import to_snake_case, with_original_headers
from podiumkit.plans import jobs, pipeline
from podiumkit.sources import catalog, files, sqlfiles

# Made-up raw results with awkward text: NULL next to '', outer spaces and
# tabs, commas, quotes, backslashes, a line break and non-ASCII letters.
AWKWARD = [
    ("2022 Winter Games", "Sprint, Men", "1", " Gold ", "Ana-Lu Reis", " 7", "AAA", "Diving (Aquatics)"),
    ("", None, "=2", "\tsilver", 'Bo "Quoted" Yu', "", "", ""),
    (None, "Épée, Individual, Women", "DNF", None, "Back\\slash", None, None, None),
    ("\\N", "\\\\N", "N", "\\", "\\n", "\\N ", "\\\\\\N", None),
    ("1906 Interim Games", "Two\nLines, Men", "3", "bronze", "Zoë Ørsted", "n/a", "B,C", "Art (Painting (Drawings))"),
    ("2022 Winter Games", "Sprint, Men", "1", " Gold ", "Ana-Lu Reis", " 7", "AAA", "Diving (Aquatics)"),
]


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="podiumkit-")


def test_csv_round_trip_is_exact(spark):
    df = spark.createDataFrame(AWKWARD, schemas.EVENT_RESULTS)
    path = os.path.join(fresh_dir(), "results")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, schemas.EVENT_RESULTS)
    assert bag(back.collect()) == bag(df.collect())


def test_csv_of_typed_table_round_trips(spark, small):
    athletes = jobs.athletes_clean_of(spark, small)
    path = os.path.join(fresh_dir(), "athletes")
    files.write_csv(athletes, path)
    back = files.read_csv(spark, path, athletes.schema)
    assert bag(back.collect()) == bag(athletes.collect())


def test_csv_rewrite_replaces_earlier_output(spark):
    df = spark.createDataFrame(AWKWARD, schemas.EVENT_RESULTS)
    path = os.path.join(fresh_dir(), "results")
    files.write_csv(df, path)
    files.write_csv(df.limit(2), path)
    assert files.read_csv(spark, path, schemas.EVENT_RESULTS).count() == 2


def test_catalog_table_round_trip(spark, odd):
    bios = jobs.bios(spark, odd)
    location = os.path.join(fresh_dir(), "games_test.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS games_test LOCATION '{location}'")
    catalog.save_table(bios, "athlete_bios", "games_test")
    back = catalog.read_table(spark, "athlete_bios", "games_test")
    assert back.columns == bios.columns
    assert bag(back.collect()) == bag(bios.collect())


def test_stored_projection_runs_over_original_headers(spark, odd):
    bios = jobs.bios(spark, odd)
    with_original_headers(bios, schemas.ATHLETE_HEADERS).createOrReplaceTempView("athletes")
    out = to_snake_case(
        sqlfiles.run_sql_file(spark, sqlfiles.stored_query_path("athletes_projection")), schemas.ATHLETE_HEADERS
    )
    assert out.columns == list(schemas.ATHLETE_COLUMNS)
    assert bag(out.collect()) == bag(bios.select(*schemas.ATHLETE_COLUMNS).collect())


def test_sql_file_from_any_path(spark):
    path = os.path.join(fresh_dir(), "q.sql")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("SELECT 1 AS one;\n")
    assert sqlfiles.run_sql_file(spark, path).first().one == 1


def test_publish_twice_keeps_only_the_second_run(spark, small):
    root = fresh_dir()
    bios, results = jobs.bios(spark, small), jobs.results(spark, small)
    first = {(r.layer, r.table_name): r.row_count for r in pipeline.run_pipeline(spark, bios, results, root).collect()}
    fewer = results.filter(F.col("games").startswith("19"))
    second = {(r.layer, r.table_name): r.row_count for r in pipeline.run_pipeline(spark, bios, fewer, root).collect()}
    assert second[("clean", "results_clean")] == fewer.count() < first[("clean", "results_clean")]
    assert spark.read.parquet(os.path.join(root, "clean", "results_clean")).count() == fewer.count()
    assert len(second) == 9


def test_published_tables_keep_their_types(spark, small):
    root = fresh_dir()
    pipeline.run_pipeline(spark, jobs.bios(spark, small), jobs.results(spark, small), root)
    assert spark.read.parquet(os.path.join(root, "transformed", "master")).schema == schemas.MASTER
    assert spark.read.parquet(os.path.join(root, "clean", "athletes_clean")).schema == schemas.ATHLETES_CLEAN
    assert spark.read.parquet(os.path.join(root, "clean", "results_clean")).schema == schemas.RESULTS_CLEAN


def test_a_failed_write_fails_the_run(spark, small):
    root = fresh_dir()
    blocker = os.path.join(root, "clean")
    with open(blocker, "w", encoding="utf-8") as handle:
        handle.write("a file where a folder must go")
    with pytest.raises(Exception):
        pipeline.run_pipeline(spark, jobs.bios(spark, small), jobs.results(spark, small), root)


def test_partitioned_master_reads_back_whole(spark, odd):
    master = jobs.master_of(spark, odd)
    path = os.path.join(fresh_dir(), "master")
    back = pipeline.publish_master_partitioned(spark, master, path)
    assert back.schema == schemas.MASTER
    assert bag(back.collect()) == bag(master.collect())
    assert any(name == "games_year=__HIVE_DEFAULT_PARTITION__" for name in os.listdir(path))
    one_year = spark.read.parquet(path).filter(F.col("games_year") == 2022)
    assert "PartitionFilters: [isnotnull(games_year" in one_year._jdf.queryExecution().executedPlan().toString()


def test_command_line_writes_a_job_result(spark, small):
    from podiumkit.__main__ import main

    out = os.path.join(fresh_dir(), "points")
    assert main(["year_total_points", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.year_total_points(spark, small).count()


def test_jdbc_reader_needs_exactly_one_of_query_or_table(spark):
    from podiumkit.sources import jdbc

    with pytest.raises(ValueError):
        jdbc.read_jdbc(spark, "jdbc:none:nowhere")
    with pytest.raises(ValueError):
        jdbc.read_jdbc(spark, "jdbc:none:nowhere", query="SELECT 1", table="t")


def test_stored_result_projection_names_the_original_headers():
    text = sqlfiles.stored_query("results_projection")
    for header in schemas.RESULT_HEADERS:
        assert f'"{header}"' in text
