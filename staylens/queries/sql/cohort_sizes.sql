SELECT cohort_month, count(*) AS cohort_users FROM ($signup_cohorts) GROUP BY ALL
