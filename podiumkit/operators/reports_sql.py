"""The reports stated in DuckDB SQL over the master table, for the tests."""

from __future__ import annotations

from podiumkit.operators.cleaning_sql import MASTER_VIEWS, round_double, rounded_ratio


def _podium(keys: str) -> str:
    return (
        MASTER_VIEWS
        + f"""
SELECT {keys}, count(athlete_id) AS total_athletes, count(medal) AS podium_appearances,
       {rounded_ratio('count(medal) * 100', 'count(athlete_id)')} AS appearance_pct
FROM master GROUP BY {keys}"""
    )


YEAR_TOTAL_POINTS = (
    MASTER_VIEWS
    + "SELECT games_year, age_group, CAST(sum(points) AS BIGINT) AS total_points FROM master GROUP BY games_year, age_group"
)

PODIUM_RATE_BY_AGE = _podium("games_year, age_group")
PODIUM_RATE_BY_COUNTRY = _podium("games_year, country, age_group")
PODIUM_RATE_BY_DISCIPLINE = _podium("games_year, age_group, discipline")


def rounded_deviation(value: str) -> str:
    """Sample standard deviation of whole numbers to two decimals, settled by comparing squares."""
    n, total, squares = f"count({value})::HUGEINT", f"sum({value})::HUGEINT", f"sum({value} * {value})::HUGEINT"
    spread, pairs = f"({n} * {squares} - {total} * {total})", f"({n} * ({n} - 1))"
    guess = f"floor(100 * sqrt({spread}::DOUBLE / nullif({pairs}, 0)::DOUBLE) + 0.5)::HUGEINT"
    return (
        f"({guess} + CASE WHEN (2 * {guess} + 1) * (2 * {guess} + 1) * {pairs} <= 40000 * {spread} THEN 1 "
        f"WHEN {guess} > 0 AND (2 * {guess} - 1) * (2 * {guess} - 1) * {pairs} > 40000 * {spread} THEN -1 ELSE 0 END)::DOUBLE / 100"
    )


PHYSICAL_STATS = (
    MASTER_VIEWS
    + f"""
SELECT games_year, discipline, performance_result,
       {rounded_ratio('sum(height_cm)', 'count(height_cm)')} AS height_mean,
       {rounded_deviation('height_cm')} AS height_std,
       {rounded_ratio('sum(weight_kg)', 'count(weight_kg)')} AS weight_mean,
       {rounded_deviation('weight_kg')} AS weight_std
FROM master GROUP BY games_year, discipline, performance_result"""
)

MEDALS_BY_COUNTRY = (
    MASTER_VIEWS
    + "SELECT country, count(medal) AS medals FROM master WHERE games_year = 2022 AND country IS NOT NULL GROUP BY country"
)

TOP_COUNTRIES = (
    MASTER_VIEWS
    + """
, medals AS (
    SELECT country, count(medal) AS medals FROM master
    WHERE games_year = 2022 AND country IS NOT NULL GROUP BY country
)
SELECT country, medals, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (ORDER BY medals DESC, country ASC) AS rank FROM medals
) WHERE rank <= 10"""
)

SORTED_REPORT = (
    MASTER_VIEWS
    + """
, points AS (
    SELECT games_year, age_group, CAST(sum(points) AS BIGINT) AS total_points
    FROM master GROUP BY games_year, age_group
)
SELECT CAST(row_number() OVER (ORDER BY games_year ASC NULLS LAST, age_group ASC NULLS LAST) AS INTEGER) AS ordinal,
       games_year, age_group, total_points
FROM points"""
)

MEDAL_BREAKDOWN_BY_COUNTRY = (
    MASTER_VIEWS
    + """
SELECT games_year, country,
       count_if(coalesce(medal = 'gold', false)) AS gold, count_if(coalesce(medal = 'silver', false)) AS silver,
       count_if(coalesce(medal = 'bronze', false)) AS bronze,
       count_if(coalesce(medal IN ('gold', 'silver', 'bronze'), false)) AS total_medals
FROM master GROUP BY games_year, country"""
)

COUNTRY_POINTS_BY_YEAR = (
    MASTER_VIEWS
    + """
SELECT games_year, country, CAST(sum(points) AS BIGINT) AS total_points,
       count_if(coalesce(points > 0, false)) AS medal_entries
FROM master GROUP BY games_year, country"""
)

LAST_ROWS = PHYSICAL_STATS.replace(
    "FROM master GROUP BY games_year, discipline, performance_result",
    "FROM master GROUP BY games_year, discipline, performance_result\n"
    "ORDER BY games_year DESC NULLS LAST, discipline DESC NULLS LAST, performance_result DESC NULLS LAST\n"
    "LIMIT 10",
)

TOP_COUNTRY_MEDAL_MATRIX = (
    MASTER_VIEWS
    + """,
podium AS (
    SELECT country, age_group, count(medal) AS medals FROM master
    WHERE games_year = 2022 AND country IS NOT NULL GROUP BY country, age_group
),
top AS (
    SELECT country FROM (
        SELECT country, row_number() OVER (ORDER BY sum(medals) DESC, country) AS rank
        FROM podium GROUP BY country
    ) WHERE rank <= 10
)
SELECT country, """
    + ", ".join(
        f"CAST(sum(medals) FILTER (WHERE age_group = '{label}') AS BIGINT) AS \"{label}\""
        for label in ("11-12", "13-19", "20-29", "30-39", "40-49", "50-59", "60-69", "70-79", "80+", "Unknown")
    )
    + "\nFROM podium WHERE country IN (SELECT country FROM top) GROUP BY country"
)
