"""Audits, profiles and previews stated in DuckDB SQL, for the tests."""

from __future__ import annotations

from podiumkit.operators.cleaning_sql import (
    ATHLETES_CLEAN_CTE,
    MASTER_VIEWS,
    RESULTS_CLEAN_CTE,
    WORD,
    valid_integer,
)

SELECT_ATHLETES = "SELECT roles, sex, used_name, born, died, noc, athlete_id, measurements FROM athlete_bios"

AUDIT_BORN_FORMAT = (
    "SELECT * FROM athlete_bios WHERE NOT coalesce(regexp_matches(born, '^\\d+ "
    + WORD
    + "+ \\d{4}'), false)"
)

AUDIT_GAMES_FORMAT = (
    "SELECT * FROM event_results WHERE NOT coalesce(regexp_matches(games, '\\d{4} "
    + WORD
    + "+ "
    + WORD
    + "+'), false)"
)

AUDIT_UNKNOWN_AGE = MASTER_VIEWS + "SELECT * FROM master WHERE age IS NULL"

COUNT_MATCHING = "SELECT count_if(coalesce(contains(used_name, '•'), false)) AS bullet_names FROM athlete_bios"

AGE_RANGE = MASTER_VIEWS + "SELECT min(age) AS min_age, max(age) AS max_age FROM master"

_RESULT_COLUMNS = [
    ("athlete_id", "bigint"),
    ("name", "string"),
    ("gender", "string"),
    ("discipline", "string"),
    ("event", "string"),
    ("medal", "string"),
    ("points", "bigint"),
    ("performance_result", "string"),
    ("position", "int"),
    ("games_year", "int"),
    ("season", "string"),
]

PROFILE_COLUMNS = f"WITH {RESULTS_CLEAN_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, '{dtype}' AS data_type, count({name}) AS non_null FROM results_clean"
    for name, dtype in _RESULT_COLUMNS
)

FIRST_ROWS = (
    f"WITH {RESULTS_CLEAN_CTE}\nSELECT * FROM results_clean ORDER BY "
    + ", ".join(f"{name} ASC NULLS FIRST" for name, _ in _RESULT_COLUMNS)
    + " LIMIT 20"
)

DUPLICATE_RESULT_ROWS = """
SELECT games, event, pos, medal, as_name, athlete_id, noc, discipline, count(*) AS copies
FROM event_results
GROUP BY games, event, pos, medal, as_name, athlete_id, noc, discipline
HAVING count(*) > 1"""

DUPLICATE_ATHLETE_IDS = f"""WITH {ATHLETES_CLEAN_CTE},
distinct_rows AS (
    SELECT athlete_id, count(*) AS n FROM athletes_clean
    GROUP BY athlete_id, name, sex, noc, height_cm, weight_kg, born_date, death_date,
             born_year, death_year, city, region, country, lifespan_years
)
SELECT athlete_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM distinct_rows GROUP BY athlete_id HAVING sum(n) > 1"""


def _present(column: str) -> str:
    return f"count_if({column} IS NOT NULL AND {column} <> '')"


RESULTS_QUALITY_SUMMARY = f"WITH {RESULTS_CLEAN_CTE},\nraw AS (SELECT * FROM event_results)\n" + "\nUNION ALL\n".join(
    f"SELECT '{field}' AS field, '{source}' AS source, present, parsed, present - parsed AS failed FROM "
    f"(SELECT (SELECT {_present(source)} FROM raw) AS present, "
    f"(SELECT count({field}) FROM results_clean) AS parsed)"
    for field, source in [
        ("athlete_id", "athlete_id"),
        ("gender", "event"),
        ("event", "event"),
        ("discipline", "discipline"),
        ("medal", "medal"),
        ("position", "pos"),
        ("games_year", "games"),
        ("season", "games"),
    ]
)

ATHLETES_QUALITY_SUMMARY = (
    f"WITH {ATHLETES_CLEAN_CTE},\nraw AS (SELECT * FROM athlete_bios WHERE {valid_integer('athlete_id')} IS NOT NULL)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{field}' AS field, '{source}' AS source, present, parsed, present - parsed AS failed FROM "
        f"(SELECT (SELECT {_present(source)} FROM raw) AS present, "
        f"(SELECT count({field}) FROM athletes_clean) AS parsed)"
        for field, source in [
            ("name", "used_name"),
            ("height_cm", "measurements"),
            ("weight_kg", "measurements"),
            ("born_date", "born"),
            ("born_year", "born"),
            ("city", "born"),
            ("region", "born"),
            ("country", "born"),
            ("death_date", "died"),
            ("death_year", "died"),
        ]
    )
)

AUDIT_CHRONOLOGY = f"""WITH {ATHLETES_CLEAN_CTE},
{RESULTS_CLEAN_CTE},
numbered AS (SELECT *, row_number() OVER () AS entry FROM results_clean WHERE athlete_id IS NOT NULL),
shown AS (
    SELECT DISTINCT r.athlete_id, entry, problem
    FROM numbered r JOIN athletes_clean a ON r.athlete_id = a.athlete_id,
         LATERAL (SELECT unnest([
             CASE WHEN games_year - born_year < 11 THEN 'too young' END,
             CASE WHEN games_year - born_year > 73 THEN 'too old' END,
             CASE WHEN games_year > death_year THEN 'after death' END
         ]) AS problem)
    WHERE problem IS NOT NULL
)
SELECT athlete_id, problem, count(*) AS results FROM shown GROUP BY athlete_id, problem
UNION ALL
SELECT athlete_id, 'died before birth', (SELECT count(*) FROM results_clean r WHERE r.athlete_id = a.athlete_id)
FROM (SELECT DISTINCT athlete_id FROM athletes_clean WHERE death_year < born_year) a"""
