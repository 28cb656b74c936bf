"""Every job with an exact answer against its DuckDB statement, over whole tables."""

from __future__ import annotations

import pytest

from rowcheck import assert_matches_sql
from podiumkit.operators import analytics_sql, cleaning_sql, identity_sql, master_sql, quality_sql, reports_sql, teams_sql
from podiumkit.plans import archive_jobs, archive_sql, column_jobs, column_jobs_sql, jobs, pipeline_sql

CASES = {
    "clean_athletes": (jobs.clean_athletes, cleaning_sql.ATHLETES_CLEAN),
    "quarantine_athletes": (jobs.quarantine_athletes, cleaning_sql.QUARANTINE_ATHLETES),
    "clean_results": (jobs.clean_results, cleaning_sql.RESULTS_CLEAN),
    "master_table": (jobs.master_table, cleaning_sql.MASTER_TABLE),
    "join_inner": (jobs.join_inner, master_sql.JOIN_INNER),
    "orphan_results": (jobs.orphan_results, master_sql.ORPHAN_RESULTS),
    "gender_sex_mismatch": (jobs.gender_sex_mismatch, master_sql.GENDER_SEX_MISMATCH),
    "year_total_points": (jobs.year_total_points, reports_sql.YEAR_TOTAL_POINTS),
    "podium_rate_by_age": (jobs.podium_rate_by_age, reports_sql.PODIUM_RATE_BY_AGE),
    "podium_rate_by_country": (jobs.podium_rate_by_country, reports_sql.PODIUM_RATE_BY_COUNTRY),
    "podium_rate_by_discipline": (jobs.podium_rate_by_discipline, reports_sql.PODIUM_RATE_BY_DISCIPLINE),
    "physical_stats": (jobs.physical_stats, reports_sql.PHYSICAL_STATS),
    "medals_by_country": (jobs.medals_by_country, reports_sql.MEDALS_BY_COUNTRY),
    "top_countries": (jobs.top_countries, reports_sql.TOP_COUNTRIES),
    "sorted_report": (jobs.sorted_report, reports_sql.SORTED_REPORT),
    "medal_breakdown_by_country": (jobs.medal_breakdown_by_country, reports_sql.MEDAL_BREAKDOWN_BY_COUNTRY),
    "country_points_by_year": (jobs.country_points_by_year, reports_sql.COUNTRY_POINTS_BY_YEAR),
    "last_rows": (jobs.last_rows, reports_sql.LAST_ROWS),
    "games_participation": (jobs.games_participation, analytics_sql.GAMES_PARTICIPATION),
    "event_programme_size": (jobs.event_programme_size, analytics_sql.EVENT_PROGRAMME_SIZE),
    "medal_streaks": (jobs.medal_streaks, analytics_sql.MEDAL_STREAKS),
    "age_trend_by_discipline": (jobs.age_trend_by_discipline, analytics_sql.AGE_TREND_BY_DISCIPLINE),
    "athlete_career_summary": (jobs.athlete_career_summary, analytics_sql.ATHLETE_CAREER_SUMMARY),
    "age_stats_by_discipline": (jobs.age_stats_by_discipline, analytics_sql.AGE_STATS_BY_DISCIPLINE),
    "bmi_stats_by_discipline": (jobs.bmi_stats_by_discipline, analytics_sql.BMI_STATS_BY_DISCIPLINE),
    "lifespan_by_birth_decade": (jobs.lifespan_by_birth_decade, analytics_sql.LIFESPAN_BY_BIRTH_DECADE),
    "select_athletes": (jobs.select_athletes, quality_sql.SELECT_ATHLETES),
    "audit_born_format": (jobs.audit_born_format, quality_sql.AUDIT_BORN_FORMAT),
    "audit_games_format": (jobs.audit_games_format, quality_sql.AUDIT_GAMES_FORMAT),
    "audit_unknown_age": (jobs.audit_unknown_age, quality_sql.AUDIT_UNKNOWN_AGE),
    "count_matching": (jobs.count_matching, quality_sql.COUNT_MATCHING),
    "age_range": (jobs.age_range, quality_sql.AGE_RANGE),
    "profile_columns": (jobs.profile_columns, quality_sql.PROFILE_COLUMNS),
    "first_rows": (jobs.first_rows, quality_sql.FIRST_ROWS),
    "duplicate_result_rows": (jobs.duplicate_result_rows, quality_sql.DUPLICATE_RESULT_ROWS),
    "duplicate_athlete_ids": (jobs.duplicate_athlete_ids, quality_sql.DUPLICATE_ATHLETE_IDS),
    "results_quality_summary": (jobs.results_quality_summary, quality_sql.RESULTS_QUALITY_SUMMARY),
    "athletes_quality_summary": (jobs.athletes_quality_summary, quality_sql.ATHLETES_QUALITY_SUMMARY),
    "publish_layer": (jobs.publish_layer, pipeline_sql.PUBLISH_LAYER),
    "publish_layers": (jobs.publish_layers, pipeline_sql.PUBLISH_LAYERS),
    "reconcile_layers": (jobs.reconcile_layers, pipeline_sql.RECONCILE_LAYERS),
    "export_reports_csv": (jobs.export_reports_csv, pipeline_sql.EXPORT_REPORTS_CSV),
    "publish_master_partitioned": (jobs.publish_master_partitioned, pipeline_sql.PUBLISH_MASTER_PARTITIONED),
    "master_from_clean_views": (jobs.master_from_clean_views, pipeline_sql.MASTER_FROM_CLEAN_VIEWS),
    "top_country_medal_matrix": (jobs.top_country_medal_matrix, reports_sql.TOP_COUNTRY_MEDAL_MATRIX),
    "athletes_by_birth_country": (jobs.athletes_by_birth_country, analytics_sql.ATHLETES_BY_BIRTH_COUNTRY),
    "feed_health_by_hour": (jobs.feed_health_by_hour, analytics_sql.FEED_HEALTH_BY_HOUR),
    "athlete_retention": (jobs.athlete_retention, analytics_sql.ATHLETE_RETENTION),
    "country_medals_vs_expected": (jobs.country_medals_vs_expected, analytics_sql.COUNTRY_MEDALS_VS_EXPECTED),
    "team_medal_table": (jobs.team_medal_table, teams_sql.TEAM_MEDAL_TABLE),
    "club_medal_table": (jobs.club_medal_table, teams_sql.CLUB_MEDAL_TABLE),
    "audit_chronology": (jobs.audit_chronology, quality_sql.AUDIT_CHRONOLOGY),
    "archive_feed_results": (archive_jobs.archive_feed_results, archive_sql.ARCHIVE_FEED_RESULTS),
    "update_layers_with_feed": (archive_jobs.update_layers_with_feed, archive_sql.UPDATE_LAYERS_WITH_FEED),
    "athlete_identity_clusters": (jobs.athlete_identity_clusters, identity_sql.ATHLETE_IDENTITY_CLUSTERS),
}

# One parsing step or one table operation at a time, over whole tables.
STEP_JOBS = [
    "athlete_name", "entry_name", "measurements", "life_date_text", "life_dates", "life_years",
    "birth_location", "split_location", "position", "games_year", "season", "gender", "discipline",
    "event_name", "empty_to_null", "normalize_medal", "medal_points", "medalist_flag", "age_at_games",
    "lifespan", "age_bucket", "age_group", "bmi", "percentage",
]
TABLE_JOBS = [
    "scan_parquet", "sink_parquet", "sink_csv", "select_results", "keep_columns", "drop_columns",
    "rename_columns", "coerce_types", "valid_ids", "filter_games_year", "join_left", "join_semi_top",
    "pivot_medals",
]
STEPS = {name: (getattr(column_jobs, name), getattr(column_jobs_sql, name.upper())) for name in STEP_JOBS}
STEPS.update({name: (getattr(jobs, name), getattr(column_jobs_sql, name.upper())) for name in TABLE_JOBS})


@pytest.mark.parametrize("name", sorted(STEPS))
def test_steps_match_sql_on_odd_tables(spark, odd, name):
    job, sql = STEPS[name]
    assert_matches_sql(job(spark, odd), sql, odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_small_tables(spark, small, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, small), sql, small)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd), sql, odd)


def test_reconcile_checks_all_hold(spark, small):
    rows = jobs.reconcile_layers(spark, small).collect()
    assert {r.check_name for r in rows} == {
        "athletes_split",
        "results_kept",
        "master_rows",
        "points_total",
        "entries_total",
    }
    assert all(r.ok for r in rows)
