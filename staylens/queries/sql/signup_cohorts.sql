SELECT user_id, date_trunc('month', signup_date)::DATE AS cohort_month, channel, plan, country
FROM app_users
WHERE signup_date IS NOT NULL
