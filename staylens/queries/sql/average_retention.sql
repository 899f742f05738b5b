SELECT months_since_signup, (2 * sum(points) // count(*) + 1) // 2 / 1e4 AS average_retention
FROM ($rate_points)
WHERE months_since_signup IN (1, 3)
GROUP BY ALL
