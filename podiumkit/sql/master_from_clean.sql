SELECT
    athletes.height_cm,
    athletes.weight_kg,
    athletes.born_year,
    athletes.death_year,
    athletes.country,
    athletes.athlete_id AS matched_athlete_id,
    results.*
FROM athletes_clean AS athletes
RIGHT JOIN results_clean AS results ON results.athlete_id = athletes.athlete_id
