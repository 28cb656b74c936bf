"""Joins of results to athletes stated in DuckDB SQL, for the tests."""

from __future__ import annotations

from podiumkit.operators.cleaning_sql import MASTER_TABLE, MASTER_VIEWS

__all__ = ["GENDER_SEX_MISMATCH", "JOIN_INNER", "MASTER_TABLE", "ORPHAN_RESULTS"]

JOIN_INNER = (
    MASTER_VIEWS
    + """
SELECT r.*, a.name AS athlete_name, a.sex, a.noc, a.height_cm, a.weight_kg, a.born_date,
       a.death_date, a.born_year, a.death_year, a.city, a.region, a.country, a.lifespan_years
FROM results_clean r
JOIN athletes_clean a ON r.athlete_id = a.athlete_id"""
)

ORPHAN_RESULTS = (
    MASTER_VIEWS
    + """
SELECT r.*, CASE WHEN r.athlete_id IS NULL THEN 'no id' ELSE 'unknown id' END AS reason
FROM results_clean r
WHERE r.athlete_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM athletes_clean a WHERE a.athlete_id = r.athlete_id)"""
)

GENDER_SEX_MISMATCH = (
    MASTER_VIEWS
    + """
SELECT r.athlete_id, a.name AS athlete_name, a.sex, r.gender, r.event, r.games_year
FROM results_clean r
JOIN athletes_clean a ON r.athlete_id = a.athlete_id
WHERE (r.gender = 'Men' AND a.sex = 'Female') OR (r.gender = 'Women' AND a.sex = 'Male')"""
)
