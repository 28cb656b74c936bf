SELECT Roles, Sex, `Used name`, Born, Died, NOC, athlete_id, Measurements
FROM athletes
