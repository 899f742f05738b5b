WITH months AS (
    SELECT user_id, signup_date,
           unnest(generate_series(date_trunc('month', signup_date), ($last_day), INTERVAL 1 MONTH))::DATE
           AS activity_month
    FROM app_users
    WHERE signup_date <= ($last_day)
)
SELECT user_id, activity_month,
       date_diff('month', signup_date, activity_month)::INT AS months_since_signup,
       coalesce(came, 0) AS is_active
FROM months
LEFT JOIN (SELECT *, 1 AS came FROM ($monthly_activity)) USING (user_id, activity_month)
