WITH observed AS (
    SELECT cohort_month, cohort_users AS size,
           unnest(range(date_diff('month', cohort_month, ($last_day)) + 1))::INT AS months_since_signup
    FROM ($cohort_sizes)
), totals AS (
    SELECT months_since_signup, sum(size)::BIGINT AS eligible_users,
           coalesce(sum(active_users), 0)::BIGINT AS active_users,
           (2 * sum(points) // count(points) + 1) // 2 / 1e4 AS average_retention
    FROM observed
    LEFT JOIN ($rate_points) USING (cohort_month, months_since_signup)
    GROUP BY ALL
)
SELECT months_since_signup, eligible_users, active_users,
       (20000 * active_users // nullif(eligible_users, 0) + 1) // 2 / 1e4 AS pooled_retention,
       average_retention
FROM totals
