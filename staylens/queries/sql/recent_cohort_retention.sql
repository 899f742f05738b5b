SELECT count(*) AS cohorts, sum(points) / (1e4 * count(*)) AS average_retention
FROM (SELECT * FROM ($rate_points) WHERE months_since_signup = 1 ORDER BY cohort_month DESC LIMIT 6)
