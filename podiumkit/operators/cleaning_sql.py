"""The cleaned tables and the master table stated in DuckDB SQL.

These are independent statements of what the Spark operators compute, used
by the tests to check them: each constant is a complete query over the raw
tables registered as views ``athlete_bios`` and ``event_results``.
DuckDB's regular expressions have no look-around and treat a failed match
as ``''``, hence the ``NULLIF`` and the explicit word classes.
"""

from __future__ import annotations

WORD = r"[\p{L}\p{Nd}_]"
NOT_WORD = r"[^\p{L}\p{Nd}_]"


def valid_integer(text: str, type_name: str = "BIGINT") -> str:
    """Integer value of text that is an optional sign and digits, spaces trimmed."""
    t = f"trim({text}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {type_name}) END"


def extract(text: str, pattern: str, group: int = 1) -> str:
    return f"NULLIF(regexp_extract({text}, '{pattern}', {group}), '')"


def whole_word(text: str, *words: str) -> str:
    alternatives = "|".join(words)
    return extract(text, f"(?:^|{NOT_WORD})({alternatives})(?:{NOT_WORD}|$)")


def rounded_ratio(n: str, d: str, digits: int = 2) -> str:
    """``n / d`` rounded half away from zero, exactly, as a double; NULL when d is 0."""
    scale = 10**digits
    den = f"NULLIF(CAST({d} AS BIGINT), 0)"
    num = f"CAST({n} AS BIGINT)"
    return (
        f"(CAST(CASE WHEN {num} < 0 THEN -((-{num} * {2 * scale} + {den}) // (2 * {den})) "
        f"ELSE ({num} * {2 * scale} + {den}) // (2 * {den}) END AS DOUBLE) / {scale})"
    )


def round_double(x: str, digits: int = 2) -> str:
    """Rounds a double half up on its shortest decimal form, as Spark's ``round`` does."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), {digits}) AS DOUBLE)"


def _date(text: str) -> str:
    return f"CAST(try_strptime({extract(text, r'(\d+ ' + WORD + r'+ \d{4})')}, '%d %B %Y') AS DATE)"


def _year(text: str) -> str:
    return f"TRY_CAST({extract(text, r'(\d{4})')} AS INTEGER)"


_LOCATION = extract("born", "(?s)in (.*)")


def clean_athletes_select(source: str, passthrough: tuple[str, ...] = ()) -> str:
    """The fourteen cleaned athlete columns of ``source`` rows with a valid id, after any ``passthrough`` columns."""
    keep = "".join(f"{c}, " for c in passthrough)
    return f"""
    SELECT {keep}athlete_id, name, sex, noc, height_cm, weight_kg, born_date, death_date,
           born_year, death_year, city, region, country,
           death_year - born_year AS lifespan_years
    FROM (
        SELECT {keep}
            {valid_integer('athlete_id')} AS athlete_id,
            translate(used_name, '•-', '  ') AS name,
            sex,
            noc,
            TRY_CAST({extract('measurements', r'(\d+)\s*cm')} AS INTEGER) AS height_cm,
            TRY_CAST({extract('measurements', r'(\d+)\s*kg')} AS INTEGER) AS weight_kg,
            {_date('born')} AS born_date,
            {_date('died')} AS death_date,
            {_year('born')} AS born_year,
            {_year('died')} AS death_year,
            {extract(_LOCATION, r'^([\p{L}\p{Nd}_\s]+),')} AS city,
            {extract(_LOCATION, r',\s([\p{L}\p{Nd}_\s]+)\s\(')} AS region,
            {extract(_LOCATION, r'\(([\p{L}\p{Nd}_]+)\)')} AS country
        FROM {source}
        WHERE {valid_integer('athlete_id')} IS NOT NULL
    )"""


ATHLETES_CLEAN_CTE = f"athletes_clean AS ({clean_athletes_select('athlete_bios')}\n)"

_MEDAL = r"NULLIF(lower(regexp_replace(medal, '^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), '')"


def clean_results_select(source: str, passthrough: tuple[str, ...] = ()) -> str:
    """The eleven cleaned result columns of ``source``, after any ``passthrough`` columns."""
    keep = "".join(f"{c}, " for c in passthrough)
    return f"""
    SELECT {keep}athlete_id, name, gender, discipline, event, medal, points,
           CASE WHEN points > 0 THEN 'Medalist' ELSE 'non-Medalist' END AS performance_result,
           position, games_year, season
    FROM (
        SELECT {keep}
            {valid_integer('athlete_id')} AS athlete_id,
            replace(as_name, '-', ' ') AS name,
            {whole_word('event', 'Men', 'Women')} AS gender,
            NULLIF(regexp_replace(discipline, '(?s)\\s\\(.*\\)', ' ', 'g'), '') AS discipline,
            {extract('event', '(?s)(.*), ')} AS event,
            clean_medal AS medal,
            CAST(CASE clean_medal WHEN 'gold' THEN 3 WHEN 'silver' THEN 2 WHEN 'bronze' THEN 1 ELSE 0 END AS BIGINT) AS points,
            {valid_integer("replace(pos, '=', ' ')", 'INTEGER')} AS position,
            {_year('games')} AS games_year,
            {whole_word('games', 'Summer', 'Winter', 'Fall', 'Spring')} AS season
        FROM (SELECT *, {_MEDAL} AS clean_medal FROM {source})
    )"""


RESULTS_CLEAN_CTE = f"results_clean AS ({clean_results_select('event_results')}\n)"

ATHLETES_CLEAN = f"WITH {ATHLETES_CLEAN_CTE}\nSELECT * FROM athletes_clean"

QUARANTINE_ATHLETES = f"SELECT * FROM athlete_bios WHERE {valid_integer('athlete_id')} IS NULL"

RESULTS_CLEAN = f"WITH {RESULTS_CLEAN_CTE}\nSELECT * FROM results_clean"


def master_select(results: str, passthrough: tuple[str, ...] = ()) -> str:
    """Rows of ``results`` left-joined to ``athletes_clean`` with age, age group and BMI."""
    keep = "".join(f"{c}, " for c in passthrough)
    bmi = rounded_ratio("CAST(weight_kg AS BIGINT) * 10000", "CAST(height_cm AS BIGINT) * CAST(height_cm AS BIGINT)")
    return f"""
    SELECT {keep}athlete_id, name, gender, discipline, event, medal, points, performance_result,
        position, games_year, season, height_cm, weight_kg, born_year, death_year, country, age,
        CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 13 THEN '11-12' WHEN age < 20 THEN '13-19'
             WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
             WHEN age < 60 THEN '50-59' WHEN age < 70 THEN '60-69' WHEN age < 80 THEN '70-79'
             ELSE '80+' END AS age_group,
        {bmi} AS bmi
    FROM (
        SELECT r.*, a.height_cm, a.weight_kg, a.born_year, a.death_year, a.country,
               r.games_year - a.born_year AS age
        FROM {results} r
        LEFT JOIN athletes_clean a ON r.athlete_id = a.athlete_id
    )"""


MASTER_CTE = f"master AS ({master_select('results_clean')}\n)"

# The three shared definitions, ready to precede a query's final SELECT.
MASTER_VIEWS = f"WITH {ATHLETES_CLEAN_CTE},\n{RESULTS_CLEAN_CTE},\n{MASTER_CTE}\n"

MASTER_TABLE = MASTER_VIEWS + "SELECT * FROM master"
