"""Repaired ids, persons and the results they explain, stated in DuckDB SQL for the tests."""

from __future__ import annotations

from podiumkit.operators.cleaning_sql import (
    ATHLETES_CLEAN_CTE, RESULTS_CLEAN_CTE, clean_athletes_select, master_select, valid_integer,
)
from podiumkit.operators.identity_sql import reach_ctes

_VALUES = (
    "name", "sex", "noc", "height_cm", "weight_kg", "born_date", "death_date",
    "born_year", "death_year", "city", "region", "country",
)

_REPAIRED = f"""WITH RECURSIVE {ATHLETES_CLEAN_CTE},
{RESULTS_CLEAN_CTE},
orphans AS (
    SELECT *, CASE WHEN athlete_id IS NULL THEN 'no id' ELSE 'unknown id' END AS reason
    FROM results_clean
    WHERE athlete_id IS NULL OR athlete_id NOT IN (SELECT athlete_id FROM athletes_clean)
),
damaged AS (SELECT * FROM athlete_bios WHERE {valid_integer('athlete_id')} IS NULL),
candidates AS (
    SELECT DISTINCT athlete_id AS raw_id, TRY_CAST(unnest(regexp_extract_all(athlete_id, '[0-9]+')) AS BIGINT) AS found
    FROM damaged
),
recovered AS (
    SELECT raw_id, min(found) AS found FROM candidates
    WHERE found IN (SELECT athlete_id FROM orphans WHERE athlete_id IS NOT NULL)
    GROUP BY raw_id HAVING count(*) = 1
),
restored AS (
    SELECT d.* REPLACE (CAST(r.found AS VARCHAR) AS athlete_id), r.raw_id
    FROM damaged d JOIN recovered r ON d.athlete_id = r.raw_id
),
athletes_repaired AS ({clean_athletes_select('restored', ('raw_id',))}
)"""

REPAIR_QUARANTINED_ATHLETES = _REPAIRED + "\nSELECT * FROM athletes_repaired"

_PERSONS = f"""{_REPAIRED},
people AS (SELECT * FROM athletes_clean UNION ALL SELECT * EXCLUDE (raw_id) FROM athletes_repaired),
{reach_ctes('people')},
placed AS (
    SELECT coalesce(l.person_id, p.athlete_id) AS person_id, p.*
    FROM people p LEFT JOIN (SELECT src, min(dst) AS person_id FROM reach GROUP BY src) l ON p.athlete_id = l.src
),
{",".join(f'''
most_{c} AS (
    SELECT person_id, {c} FROM placed WHERE {c} IS NOT NULL GROUP BY person_id, {c}
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, {c}) = 1
)''' for c in _VALUES)},
persons AS (
    SELECT person_id, athlete_ids, {", ".join(_VALUES)}, death_year - born_year AS lifespan_years
    FROM (SELECT person_id, list_sort(list(DISTINCT athlete_id)) AS athlete_ids FROM placed GROUP BY person_id)
    {" ".join(f"LEFT JOIN most_{c} USING (person_id)" for c in _VALUES)}
)"""

CONSOLIDATE_ATHLETES = _PERSONS + "\nSELECT * FROM persons"


def _key(name: str) -> str:
    return f"NULLIF(regexp_replace(trim(lower({name}), ' '), ' +', ' ', 'g'), '')"


_MATCHED = f"""{_PERSONS},
holders AS (SELECT unnest(athlete_ids) AS athlete_id, person_id, name AS holder_name FROM persons),
asked AS (SELECT DISTINCT name, games_year FROM results_clean),
namesakes AS (
    SELECT a.name, a.games_year, count(*) AS fitting, min(p.person_id) AS person_id
    FROM asked a JOIN persons p ON {_key('a.name')} = {_key('p.name')} AND a.games_year - p.born_year BETWEEN 11 AND 73
    GROUP BY a.name, a.games_year
)"""

_OUTCOME = "CASE WHEN n.fitting IS NULL THEN 'none' WHEN n.fitting = 1 THEN 'name' ELSE 'ambiguous' END"
_NAMESAKE = "CASE WHEN n.fitting = 1 THEN n.person_id END"

ATTRIBUTE_ORPHAN_RESULTS = f"""{_MATCHED}
SELECT o.*, coalesce(h.person_id, {_NAMESAKE}) AS person_id,
       CASE WHEN h.person_id IS NOT NULL THEN 'id' ELSE {_OUTCOME} END AS outcome
FROM orphans o LEFT JOIN holders h ON o.athlete_id = h.athlete_id
LEFT JOIN namesakes n ON o.name = n.name AND o.games_year = n.games_year"""

REASSIGN_MISFILED_RESULTS = f"""{_MATCHED}
SELECT r.*, h.person_id AS filed_under, {_NAMESAKE} AS person_id, {_OUTCOME} AS outcome
FROM results_clean r JOIN holders h ON r.athlete_id = h.athlete_id
LEFT JOIN namesakes n ON r.name = n.name AND r.games_year = n.games_year
WHERE NOT list_has_any(string_split({_key('r.name')}, ' '), string_split({_key('h.holder_name')}, ' '))"""

# The master statement joins on athlete_id, so results and persons meet there under the person's id.
_BY_PERSON = master_select("by_person", ("result_id",)).replace("athletes_clean", "person_rows")

REPAIRED_MASTER = f"""{_MATCHED},
by_person AS (
    SELECT r.* REPLACE (coalesce(h.person_id, {_NAMESAKE}) AS athlete_id), r.athlete_id AS result_id
    FROM results_clean r LEFT JOIN holders h ON r.athlete_id = h.athlete_id
    LEFT JOIN namesakes n ON r.name = n.name AND r.games_year = n.games_year
),
person_rows AS (SELECT * EXCLUDE (person_id), person_id AS athlete_id FROM persons)
SELECT athlete_id AS person_id, result_id AS athlete_id, * EXCLUDE (athlete_id, result_id) FROM ({_BY_PERSON})"""
