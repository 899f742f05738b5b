SELECT *
FROM (
    SELECT user_id, greatest(signup_date, max(activity_date)) AS last_active_date,
           (($last_day) - last_active_date)::INT AS inactive_days
    FROM app_users
    LEFT JOIN ($engaged) USING (user_id)
    GROUP BY user_id, signup_date
)
WHERE inactive_days >= 45
