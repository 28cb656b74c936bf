"""The final results of the live-feed streams stated in DuckDB SQL, for the tests.

A stream's final result after the whole feed has been processed is a plain
function of the feed table, which is what these queries state.  A message is
its earliest copy: its arrival and, should copies ever disagree, its content.
"""

from __future__ import annotations

from podiumkit.operators.cleaning_sql import (
    ATHLETES_CLEAN_CTE,
    MASTER_CTE,
    RESULTS_CLEAN_CTE,
    clean_results_select,
    master_select,
    rounded_ratio,
)

_RAW = ("games", "event", "pos", "medal", "as_name", "athlete_id", "noc", "discipline")

MESSAGES_CTE = (
    """
messages AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(sent_at) AS delay_us FROM (
        SELECT msg_id, arg_min_null(sent_at, landed_at) AS sent_at, min(landed_at) AS arrived_at, """
    + ", ".join(f"arg_min_null({c}, landed_at) AS {c}" for c in _RAW)
    + """
        FROM result_feed GROUP BY msg_id
    )
),
on_time AS (SELECT * FROM messages WHERE delay_us <= 3600000000),
clean_feed AS ("""
    + clean_results_select("on_time", ("msg_id", "sent_at", "arrived_at"))
    + """
)"""
)

FEED_VIEWS = f"WITH {MESSAGES_CTE},\n{ATHLETES_CLEAN_CTE},\nenriched AS ({master_select('clean_feed', ('msg_id',))}\n)\n"

STREAM_CLEAN_FEED = FEED_VIEWS + "SELECT * FROM clean_feed"

STREAM_LATE_MESSAGES = (
    FEED_VIEWS
    + """
SELECT msg_id, sent_at, arrived_at, CAST(delay_us // 1000000 AS BIGINT) AS delay_seconds
FROM messages WHERE delay_us > 3600000000"""
)

STREAM_MEDALS_PER_HOUR = (
    FEED_VIEWS
    + """
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS window_start, count(*) AS messages,
       count(medal) AS medals, CAST(sum(points) AS BIGINT) AS points
FROM clean_feed GROUP BY 1"""
)

STREAM_MASTER_ENRICH = FEED_VIEWS + "SELECT * FROM enriched"

STREAM_PODIUM_RATE_BY_DISCIPLINE = (
    FEED_VIEWS
    + f"""
SELECT games_year, age_group, discipline, count(athlete_id) AS total_athletes,
       count(medal) AS podium_appearances,
       {rounded_ratio('count(medal) * 100', 'count(athlete_id)')} AS appearance_pct
FROM enriched GROUP BY games_year, age_group, discipline"""
)

STREAM_UNATTRIBUTED_MESSAGES = (
    FEED_VIEWS
    + """
SELECT f.msg_id, f.sent_at, o.athlete_id, o.as_name,
       CASE WHEN f.athlete_id IS NULL THEN 'no id' ELSE 'unknown id' END AS reason
FROM clean_feed f JOIN on_time o ON f.msg_id = o.msg_id
WHERE f.athlete_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM athletes_clean a WHERE a.athlete_id = f.athlete_id)"""
)

STREAM_YEAR_TOTAL_POINTS = (
    FEED_VIEWS
    + f""",
{RESULTS_CLEAN_CTE},
{MASTER_CTE},
both_sources AS (
    SELECT games_year, age_group, points FROM master
    UNION ALL SELECT games_year, age_group, points FROM enriched
)
SELECT games_year, age_group, CAST(sum(points) AS BIGINT) AS total_points
FROM both_sources GROUP BY games_year, age_group"""
)

STREAM_MEDAL_BREAKDOWN_BY_COUNTRY = (
    FEED_VIEWS
    + f""",
{RESULTS_CLEAN_CTE},
{MASTER_CTE},
both_sources AS (
    SELECT games_year, country, medal FROM master
    UNION ALL SELECT games_year, country, medal FROM enriched
)
SELECT games_year, country,
       count_if(coalesce(medal = 'gold', false)) AS gold,
       count_if(coalesce(medal = 'silver', false)) AS silver,
       count_if(coalesce(medal = 'bronze', false)) AS bronze,
       count_if(coalesce(medal IN ('gold', 'silver', 'bronze'), false)) AS total_medals
FROM both_sources GROUP BY games_year, country"""
)
