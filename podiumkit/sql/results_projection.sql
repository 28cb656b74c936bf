SELECT "Games", "Event", "Pos", "Medal", "As", "athlete_id", "NOC", "Discipline"
FROM results
