WITH sizes AS (
    SELECT user_id, count(*) OVER (PARTITION BY channel, plan, country, cohort_month) AS cohort_users
    FROM ($signup_cohorts)
)
SELECT channel, plan, country, cohort_month, months_since_signup, cohort_users,
       count(*) AS active_users,
       (20000 * count(*) // nullif(cohort_users, 0) + 1) // 2 / 1e4 AS retention_rate
FROM ($cohort_activity)
JOIN sizes USING (user_id)
GROUP BY channel, plan, country, cohort_month, months_since_signup, cohort_users
