"""The column jobs and the table-level jobs stated in DuckDB SQL, for the tests."""

from __future__ import annotations

from podiumkit.operators.cleaning_sql import (
    ATHLETES_CLEAN_CTE,
    MASTER_VIEWS,
    RESULTS_CLEAN_CTE,
    WORD,
    _MEDAL,
    extract,
    rounded_ratio,
    valid_integer,
    whole_word,
)

_DATE_TEXT = r"(\d+ " + WORD + r"+ \d{4})"


def _date(text: str) -> str:
    return f"CAST(try_strptime({extract(text, _DATE_TEXT)}, '%d %B %Y') AS DATE)"


def _year(text: str) -> str:
    return f"TRY_CAST({extract(text, r'(\d{4})')} AS INTEGER)"


_LOCATION = extract("born", "(?s)in (.*)")
_POINTS = "CAST(CASE m WHEN 'gold' THEN 3 WHEN 'silver' THEN 2 WHEN 'bronze' THEN 1 ELSE 0 END AS BIGINT)"
_AGE_GROUP = """CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 13 THEN '11-12' WHEN age < 20 THEN '13-19'
     WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
     WHEN age < 60 THEN '50-59' WHEN age < 70 THEN '60-69' WHEN age < 80 THEN '70-79' ELSE '80+' END"""
_AGE_BUCKET = """CASE WHEN age IS NULL THEN NULL WHEN age < 13 THEN 0 WHEN age < 20 THEN 1 WHEN age < 30 THEN 2
     WHEN age < 40 THEN 3 WHEN age < 50 THEN 4 WHEN age < 60 THEN 5 WHEN age < 70 THEN 6
     WHEN age < 80 THEN 7 ELSE 8 END"""

ATHLETE_NAME = "SELECT used_name, translate(used_name, '•-', '  ') AS name FROM athlete_bios"
ENTRY_NAME = "SELECT as_name, replace(as_name, '-', ' ') AS name FROM event_results"
MEASUREMENTS = (
    f"SELECT measurements, TRY_CAST({extract('measurements', r'(\d+)\s*cm')} AS INTEGER) AS height_cm, "
    f"TRY_CAST({extract('measurements', r'(\d+)\s*kg')} AS INTEGER) AS weight_kg FROM athlete_bios"
)
LIFE_DATE_TEXT = (
    f"SELECT born, died, {extract('born', _DATE_TEXT)} AS born_date_text, "
    f"{extract('died', _DATE_TEXT)} AS death_date_text FROM athlete_bios"
)
LIFE_DATES = f"SELECT born, died, {_date('born')} AS born_date, {_date('died')} AS death_date FROM athlete_bios"
LIFE_YEARS = f"SELECT born, died, {_year('born')} AS born_year, {_year('died')} AS death_year FROM athlete_bios"
BIRTH_LOCATION = f"SELECT born, {_LOCATION} AS birth_location FROM athlete_bios"
SPLIT_LOCATION = (
    f"SELECT born, {extract(_LOCATION, r'^([\p{L}\p{Nd}_\s]+),')} AS city, "
    f"{extract(_LOCATION, r',\s([\p{L}\p{Nd}_\s]+)\s\(')} AS region, "
    f"{extract(_LOCATION, r'\(([\p{L}\p{Nd}_]+)\)')} AS country FROM athlete_bios"
)
POSITION = f"SELECT pos, {valid_integer("replace(pos, '=', ' ')", 'INTEGER')} AS position FROM event_results"
GAMES_YEAR = f"SELECT games, {_year('games')} AS games_year FROM event_results"
SEASON = f"SELECT games, {whole_word('games', 'Summer', 'Winter', 'Fall', 'Spring')} AS season FROM event_results"
GENDER = f"SELECT event, {whole_word('event', 'Men', 'Women')} AS gender FROM event_results"
DISCIPLINE = (
    "SELECT discipline, NULLIF(regexp_replace(discipline, '(?s)\\s\\(.*\\)', ' ', 'g'), '') AS clean_discipline "
    "FROM event_results"
)
EVENT_NAME = f"SELECT event, {extract('event', '(?s)(.*), ')} AS event_name FROM event_results"
EMPTY_TO_NULL = "SELECT " + ", ".join(
    f"NULLIF({c}, '') AS {c}" for c in ("games", "event", "pos", "medal", "as_name", "athlete_id", "noc", "discipline")
) + " FROM event_results"
NORMALIZE_MEDAL = f"SELECT medal, {_MEDAL} AS clean_medal FROM event_results"
MEDAL_POINTS = f"SELECT medal, {_POINTS} AS points FROM (SELECT medal, {_MEDAL} AS m FROM event_results)"
MEDALIST_FLAG = (
    f"SELECT medal, CASE WHEN {_POINTS} > 0 THEN 'Medalist' ELSE 'non-Medalist' END AS performance_result "
    f"FROM (SELECT medal, {_MEDAL} AS m FROM event_results)"
)
AGE_AT_GAMES = MASTER_VIEWS + "SELECT games_year, born_year, games_year - born_year AS age FROM master"
LIFESPAN = f"WITH {ATHLETES_CLEAN_CTE}\nSELECT born_year, death_year, death_year - born_year AS lifespan_years FROM athletes_clean"
AGE_BUCKET = MASTER_VIEWS + f"SELECT age, {_AGE_BUCKET} AS age_bucket FROM master"
AGE_GROUP = MASTER_VIEWS + f"SELECT age, {_AGE_GROUP} AS age_group FROM master"
BMI = (
    f"WITH {ATHLETES_CLEAN_CTE}\nSELECT height_cm, weight_kg, "
    + rounded_ratio("CAST(weight_kg AS BIGINT) * 10000", "CAST(height_cm AS BIGINT) * CAST(height_cm AS BIGINT)")
    + " AS bmi FROM athletes_clean"
)
PERCENTAGE = (
    MASTER_VIEWS
    + f"""
SELECT podium_appearances, total_athletes,
       {rounded_ratio('podium_appearances * 100', 'total_athletes')} AS appearance_pct
FROM (SELECT count(medal) AS podium_appearances, count(athlete_id) AS total_athletes
      FROM master GROUP BY games_year, age_group)"""
)

SCAN_PARQUET = "SELECT * FROM event_results"
SINK_PARQUET = f"WITH {RESULTS_CLEAN_CTE}\nSELECT * FROM results_clean"
SINK_CSV = SINK_PARQUET
SELECT_RESULTS = "SELECT games, event, pos, medal, as_name, athlete_id, noc, discipline FROM event_results"
KEEP_COLUMNS = (
    f"WITH {ATHLETES_CLEAN_CTE}\nSELECT athlete_id, name, sex, noc, height_cm, weight_kg, born_date, "
    "death_date, born_year, death_year, city, region, country FROM athletes_clean"
)
DROP_COLUMNS = "SELECT athlete_id, sex, noc FROM athlete_bios"
RENAME_COLUMNS = (
    'SELECT games AS "Games", event AS "Event", pos AS "Pos", medal AS "Medal", as_name AS "As", '
    'athlete_id, noc AS "NOC", discipline AS "Discipline" FROM event_results'
)
COERCE_TYPES = (
    f"SELECT games, event, {valid_integer('pos', 'INTEGER')} AS pos, medal, as_name, "
    f"{valid_integer('athlete_id')} AS athlete_id, noc, discipline FROM event_results"
)
VALID_IDS = f"SELECT * FROM athlete_bios WHERE {valid_integer('athlete_id')} IS NOT NULL"
FILTER_GAMES_YEAR = MASTER_VIEWS + "SELECT * FROM master WHERE games_year = 2022"
JOIN_LEFT = (
    MASTER_VIEWS
    + """
SELECT r.*, a.height_cm, a.weight_kg, a.born_year, a.death_year, a.country
FROM results_clean r LEFT JOIN athletes_clean a ON r.athlete_id = a.athlete_id"""
)
JOIN_SEMI_TOP = (
    MASTER_VIEWS
    + f""",
podium AS (
    SELECT games_year, country, age_group, count(athlete_id) AS total_athletes,
           count(medal) AS podium_appearances,
           {rounded_ratio('count(medal) * 100', 'count(athlete_id)')} AS appearance_pct
    FROM master WHERE games_year = 2022 GROUP BY games_year, country, age_group
),
top AS (
    SELECT country FROM (
        SELECT country, row_number() OVER (ORDER BY count(medal) DESC, country) AS rank
        FROM master WHERE games_year = 2022 AND country IS NOT NULL GROUP BY country
    ) WHERE rank <= 10
)
SELECT * FROM podium WHERE country IN (SELECT country FROM top)"""
)
PIVOT_MEDALS = (
    MASTER_VIEWS
    + """,
podium AS (
    SELECT country, age_group, count(medal) AS medals FROM master
    WHERE games_year = 2022 AND country IS NOT NULL GROUP BY country, age_group
)
SELECT country, """
    + ", ".join(
        f"CAST(sum(medals) FILTER (WHERE age_group = '{label}') AS BIGINT) AS \"{label}\""
        for label in ("11-12", "13-19", "20-29", "30-39", "40-49", "50-59", "60-69", "70-79", "80+", "Unknown")
    )
    + "\nFROM podium GROUP BY country"
)
