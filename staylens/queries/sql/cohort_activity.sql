SELECT user_id, cohort_month, activity_month,
       date_diff('month', cohort_month, activity_month)::INT AS months_since_signup,
       channel, plan, country
FROM ($signup_cohorts)
JOIN ($monthly_activity) USING (user_id)
WHERE months_since_signup >= 0
