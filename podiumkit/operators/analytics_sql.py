"""The exact analytics stated in DuckDB SQL, for the tests.

The approximate queries have no statement: their results are only bounded in
error, and the tests check those bounds against the exact counterparts here.
"""

from __future__ import annotations

from podiumkit.operators.cleaning_sql import (
    ATHLETES_CLEAN_CTE,
    MASTER_VIEWS,
    RESULTS_CLEAN_CTE,
    rounded_ratio,
)

GAMES_PARTICIPATION = f"""WITH {RESULTS_CLEAN_CTE}
SELECT games_year, season, count(*) AS entries, count(DISTINCT athlete_id) AS athletes,
       count(medal) AS medals
FROM results_clean GROUP BY games_year, season"""

EVENT_PROGRAMME_SIZE = f"""WITH {RESULTS_CLEAN_CTE}
SELECT games_year, season, discipline, count(DISTINCT event) AS events, count(*) AS entries,
       count_if(coalesce(gender IN ('Men', 'Women'), false)) AS gendered_entries
FROM results_clean GROUP BY games_year, season, discipline"""

ATHLETE_CAREER_SUMMARY = (
    MASTER_VIEWS
    + """
SELECT athlete_id, count(*) AS entries, count_if(coalesce(points > 0, false)) AS medals,
       CAST(sum(points) AS BIGINT) AS total_points, min(games_year) AS first_games_year,
       max(games_year) AS last_games_year, count(DISTINCT discipline) AS disciplines
FROM master WHERE athlete_id IS NOT NULL GROUP BY athlete_id"""
)

MEDAL_STREAKS = (
    MASTER_VIEWS
    + """,
editions AS (
    SELECT season, games_year, row_number() OVER (PARTITION BY season ORDER BY games_year) AS number
    FROM (SELECT DISTINCT season, games_year FROM results_clean WHERE season IS NOT NULL AND games_year IS NOT NULL)
),
medals AS (
    SELECT DISTINCT athlete_id, season, games_year, number FROM results_clean JOIN editions USING (season, games_year)
    WHERE points > 0 AND athlete_id IS NOT NULL
),
runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY athlete_id, season ORDER BY number) AS run FROM medals
),
streaks AS (
    SELECT athlete_id, season, CAST(count(*) AS INT) AS editions, min(games_year) AS first_year, max(games_year) AS last_year
    FROM runs GROUP BY athlete_id, season, run HAVING count(*) > 1
)
SELECT * FROM streaks
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY editions DESC, first_year, season) = 1"""
)

AGE_TREND_BY_DISCIPLINE = (
    MASTER_VIEWS
    + f"""
SELECT discipline, CAST(games_year - games_year % 10 AS INT) AS decade, count(*) AS aged_entries,
       {rounded_ratio('sum(age)', 'count(age)')} AS mean_age, median(age) AS median_age
FROM master WHERE age IS NOT NULL GROUP BY 1, 2"""
)

AGE_STATS_BY_DISCIPLINE = (
    MASTER_VIEWS
    + f"""
SELECT season, discipline, count(age) AS aged_entries, min(age) AS min_age, max(age) AS max_age,
       {rounded_ratio('sum(age)', 'count(age)')} AS mean_age
FROM master GROUP BY season, discipline"""
)

BMI_STATS_BY_DISCIPLINE = (
    MASTER_VIEWS
    + f"""
SELECT discipline, performance_result, count(bmi) AS bmi_entries,
       {rounded_ratio('sum(CAST(round(bmi * 100) AS BIGINT))', 'count(bmi) * 100')} AS mean_bmi
FROM master GROUP BY discipline, performance_result"""
)

LIFESPAN_BY_BIRTH_DECADE = f"""WITH {ATHLETES_CLEAN_CTE}
SELECT CAST(born_year - (born_year % 10) AS INTEGER) AS birth_decade, count(*) AS athletes,
       min(lifespan_years) AS min_lifespan, max(lifespan_years) AS max_lifespan,
       {rounded_ratio('sum(lifespan_years)', 'count(lifespan_years)')} AS mean_lifespan
FROM athletes_clean WHERE lifespan_years IS NOT NULL GROUP BY 1"""

ATHLETES_BY_BIRTH_COUNTRY = (
    MASTER_VIEWS
    + """
SELECT country, count(DISTINCT athlete_id) AS athletes, count(*) AS entries,
       count_if(coalesce(points > 0, false)) AS medal_entries,
       min(games_year) AS first_games_year, max(games_year) AS last_games_year
FROM master WHERE athlete_id IS NOT NULL GROUP BY country"""
)

FEED_HEALTH_BY_HOUR = """
WITH deliveries AS (
    SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS hour_start, count(*) AS deliveries
    FROM result_feed GROUP BY 1
),
messages AS (
    SELECT msg_id, min(landed_at) AS arrived_at, arg_min(sent_at, landed_at) AS sent_at
    FROM result_feed GROUP BY msg_id
),
arrivals AS (
    SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, count(*) AS messages,
           count_if(epoch_us(arrived_at) - epoch_us(sent_at) > 3600000000) AS late_messages,
           count_if(epoch_us(arrived_at) - epoch_us(sent_at) < 0) AS early_messages
    FROM messages GROUP BY 1
)
SELECT d.hour_start, d.deliveries, coalesce(a.messages, 0) AS messages,
       d.deliveries - coalesce(a.messages, 0) AS redelivered,
       coalesce(a.late_messages, 0) AS late_messages, coalesce(a.early_messages, 0) AS early_messages
FROM deliveries d LEFT JOIN arrivals a ON d.hour_start = a.hour_start"""

ATHLETE_RETENTION = f"""WITH {RESULTS_CLEAN_CTE},
taken AS (
    SELECT DISTINCT season, athlete_id, games_year FROM results_clean
    WHERE athlete_id IS NOT NULL AND games_year IS NOT NULL AND season IS NOT NULL
),
debuts AS (SELECT season, athlete_id, min(games_year) AS debut_year FROM taken GROUP BY season, athlete_id),
cohorts AS (SELECT season, debut_year, count(*) AS cohort FROM debuts GROUP BY season, debut_year),
editions AS (SELECT DISTINCT season, games_year FROM results_clean WHERE games_year IS NOT NULL AND season IS NOT NULL),
counts AS (
    SELECT season, debut_year, games_year, count(*) AS athletes
    FROM taken JOIN debuts USING (season, athlete_id) GROUP BY season, debut_year, games_year
)
SELECT season, debut_year, games_year,
       (SELECT count(*) FROM editions e WHERE e.season = c.season AND e.games_year > debut_year AND e.games_year <= c.games_year) AS editions_later,
       cohort, athletes, {rounded_ratio('athletes * 100', 'cohort')} AS retention_pct
FROM counts c JOIN cohorts USING (season, debut_year)"""

COUNTRY_MEDALS_VS_EXPECTED = (
    MASTER_VIEWS
    + """,
expected AS (
    SELECT games_year, country, points > 0 AS won,
           avg(CASE WHEN points > 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY games_year, age_group, discipline) AS chance
    FROM master
)
SELECT games_year, country, count(*) AS entries, count_if(won) AS medals, sum(chance) AS expected_medals,
       CASE WHEN sum(chance) > 0 THEN count_if(won) / sum(chance) END AS medal_index
FROM expected GROUP BY games_year, country"""
)
