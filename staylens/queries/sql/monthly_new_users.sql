SELECT cohort_month AS signup_month, channel, count(*) AS new_users
FROM ($signup_cohorts)
GROUP BY ALL
