"""Medals of teams and clubs stated in DuckDB SQL, for the tests.

The forecast has no statement: its model is free, and tests check what it may use and how well it does.
"""

from __future__ import annotations

from podiumkit.operators.cleaning_sql import RESULTS_CLEAN_CTE, clean_results_select, valid_integer

TEAM_MEDAL_TABLE = f"""WITH cleaned AS ({clean_results_select('event_results', ('noc', 'discipline AS raw_discipline', 'event AS raw_event')).replace(
    'SELECT noc, discipline AS raw_discipline, event AS raw_event, athlete_id', 'SELECT noc, raw_discipline, raw_event, athlete_id'
)}
),
medals AS (
    SELECT DISTINCT games_year, season, noc, raw_discipline, raw_event, medal
    FROM cleaned WHERE noc IS NOT NULL AND medal IN ('gold', 'silver', 'bronze')
),
counted AS (
    SELECT games_year, season, noc, count_if(medal = 'gold') AS gold, count_if(medal = 'silver') AS silver,
           count_if(medal = 'bronze') AS bronze, count(*) AS total_medals
    FROM medals GROUP BY games_year, season, noc
)
SELECT *, 1 + (
    SELECT count(*) FROM counted b
    WHERE b.games_year IS NOT DISTINCT FROM a.games_year AND b.season IS NOT DISTINCT FROM a.season
      AND (b.gold, b.silver, b.bronze) > (a.gold, a.silver, a.bronze)
) AS rank FROM counted a"""

CLUB_MEDAL_TABLE = f"""WITH {RESULTS_CLEAN_CTE},
members AS (
    SELECT DISTINCT athlete_id, trim(item, ' ') AS club FROM (
        SELECT {valid_integer('athlete_id')} AS athlete_id, unnest(string_split(affiliations, ' / ')) AS item FROM athlete_bios
    ) WHERE athlete_id IS NOT NULL AND trim(item, ' ') != ''
)
SELECT club, count(DISTINCT m.athlete_id) AS members, count(DISTINCT CASE WHEN points > 0 THEN m.athlete_id END) AS medalists,
       count_if(coalesce(points > 0, false)) AS medals, CAST(coalesce(sum(points), 0) AS BIGINT) AS total_points
FROM members m LEFT JOIN results_clean r ON m.athlete_id = r.athlete_id GROUP BY club"""
