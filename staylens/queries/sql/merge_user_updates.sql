SELECT user_id, signup_date, signup_month, channel, plan, country
FROM app_users
WHERE user_id NOT IN (SELECT user_id FROM user_updates)
UNION ALL
SELECT user_id, signup_date, date_trunc('month', signup_date)::DATE, channel, plan, country
FROM ($deciding_updates)
WHERE NOT is_deleted
