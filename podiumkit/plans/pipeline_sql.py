"""What the batch run publishes, stated in DuckDB SQL, for the tests."""

from __future__ import annotations

from podiumkit.operators.cleaning_sql import MASTER_TABLE, MASTER_VIEWS, valid_integer

_REPORT_GROUPS = {
    "year_total_points": "games_year, age_group",
    "podium_rate_by_age": "games_year, age_group",
    "podium_rate_by_country": "games_year, country, age_group",
    "podium_rate_by_discipline": "games_year, age_group, discipline",
    "physical_stats": "games_year, discipline, performance_result",
}


def _groups(keys: str) -> str:
    return f"(SELECT count(*) FROM (SELECT {keys} FROM master GROUP BY {keys}))"


PUBLISH_LAYERS = (
    MASTER_VIEWS
    + f"""
SELECT 'clean' AS layer, 'athletes_clean' AS table_name, (SELECT count(*) FROM athletes_clean) AS row_count
UNION ALL SELECT 'clean', 'results_clean', (SELECT count(*) FROM results_clean)
UNION ALL SELECT 'quarantine', 'athletes_quarantine',
    (SELECT count(*) FROM athlete_bios WHERE {valid_integer('athlete_id')} IS NULL)
UNION ALL SELECT 'transformed', 'master', (SELECT count(*) FROM master)
"""
    + "\n".join(
        f"UNION ALL SELECT 'transformed', '{name}', {_groups(keys)}" for name, keys in _REPORT_GROUPS.items()
    )
)

EXPORT_REPORTS_CSV = (
    MASTER_VIEWS
    + """
SELECT 'athletes_clean' AS file_name, (SELECT count(*) FROM athletes_clean) AS row_count
UNION ALL SELECT 'results_clean', (SELECT count(*) FROM results_clean)
"""
    + "\n".join(
        f"UNION ALL SELECT '{name}', {_groups(_REPORT_GROUPS[name])}"
        for name in ("year_total_points", "podium_rate_by_country", "physical_stats")
    )
)

RECONCILE_LAYERS = (
    MASTER_VIEWS
    + f""",
figures AS (
    SELECT 'athletes_split' AS check_name,
           (SELECT count(*) FROM athlete_bios) AS expected,
           (SELECT count(*) FROM athletes_clean)
             + (SELECT count(*) FROM athlete_bios WHERE {valid_integer('athlete_id')} IS NULL) AS actual
    UNION ALL SELECT 'results_kept', (SELECT count(*) FROM event_results), (SELECT count(*) FROM results_clean)
    UNION ALL SELECT 'master_rows',
           (SELECT CAST(sum(coalesce(n, 1)) AS BIGINT) FROM results_clean r
              LEFT JOIN (SELECT athlete_id, count(*) AS n FROM athletes_clean
                         WHERE athlete_id IS NOT NULL GROUP BY athlete_id) a
              ON r.athlete_id = a.athlete_id),
           (SELECT count(*) FROM master)
    UNION ALL SELECT 'points_total', (SELECT CAST(coalesce(sum(points), 0) AS BIGINT) FROM master),
           (SELECT CAST(coalesce(sum(total_points), 0) AS BIGINT) FROM
              (SELECT sum(points) AS total_points FROM master GROUP BY games_year, age_group))
    UNION ALL SELECT 'entries_total', (SELECT count(athlete_id) FROM master),
           (SELECT CAST(coalesce(sum(t), 0) AS BIGINT) FROM
              (SELECT count(athlete_id) AS t FROM master GROUP BY games_year, age_group))
)
SELECT check_name, CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual,
       expected = actual AS ok
FROM figures"""
)

PUBLISH_MASTER_PARTITIONED = MASTER_TABLE

MASTER_FROM_CLEAN_VIEWS = (
    MASTER_VIEWS
    + """
SELECT a.height_cm, a.weight_kg, a.born_year, a.death_year, a.country,
       a.athlete_id AS matched_athlete_id, r.*
FROM athletes_clean a
RIGHT JOIN results_clean r ON r.athlete_id = a.athlete_id"""
)

PUBLISH_LAYER = (
    MASTER_VIEWS
    + """
SELECT 'clean' AS layer, 'athletes_clean' AS table_name, (SELECT count(*) FROM athletes_clean) AS row_count
UNION ALL SELECT 'clean', 'results_clean', (SELECT count(*) FROM results_clean)"""
)
