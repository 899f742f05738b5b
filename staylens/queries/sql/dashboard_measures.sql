WITH means AS (
    SELECT months_since_signup, sum(points) / (1e4 * count(*)) AS rate FROM ($rate_points) GROUP BY ALL
)
SELECT total_users, latest_dau, latest_mau,
       latest_dau / nullif(latest_mau, 0) AS dau_mau_stickiness, latest_month_churn_rate,
       (SELECT rate FROM means WHERE months_since_signup = 1) AS month_1_retention,
       (SELECT rate FROM means WHERE months_since_signup = 3) AS month_3_retention
FROM ($kpi_summary)
