SELECT cohort_month, months_since_signup, cohort_users, count(*) AS active_users,
       (20000 * count(*) // nullif(cohort_users, 0) + 1) // 2 / 1e4 AS retention_rate
FROM ($cohort_activity)
JOIN ($cohort_sizes) USING (cohort_month)
GROUP BY cohort_month, months_since_signup, cohort_users
