"""Identity clusters stated in DuckDB SQL, for the tests.

The statement computes the transitive closure of the links with a recursive
query; it enumerates pairs within each cluster, which is fine for checking
but is exactly what the Spark operator avoids.
"""

from __future__ import annotations

from podiumkit.operators.cleaning_sql import ATHLETES_CLEAN_CTE



def reach_ctes(athletes: str) -> str:
    """CTEs ending in ``reach``: every pair (src, dst) of ids linked directly or through others."""
    return f"""memberships AS (
    SELECT DISTINCT athlete_id, lower(name) AS name_key, born_year AS year_key
    FROM {athletes}
    WHERE athlete_id IS NOT NULL AND name IS NOT NULL AND born_year IS NOT NULL
),
links AS (
    SELECT DISTINCT a.athlete_id AS src, b.athlete_id AS dst
    FROM memberships a JOIN memberships b ON a.name_key = b.name_key AND a.year_key = b.year_key
),
reach(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
)"""


ATHLETE_IDENTITY_CLUSTERS = f"""WITH RECURSIVE {ATHLETES_CLEAN_CTE},
{reach_ctes('athletes_clean')}
SELECT src AS athlete_id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) >= 2"""
