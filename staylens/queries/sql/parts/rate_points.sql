-- Cohort retention with each rate as a whole number of basis points, which sum exactly.
SELECT *, round(retention_rate * 10000)::BIGINT AS points FROM ($cohort_retention)
