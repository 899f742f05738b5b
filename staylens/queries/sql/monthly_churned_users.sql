SELECT activity_month, count(user_id) AS churned_users
FROM (
    SELECT user_id, date_trunc('month', event_time)::DATE AS activity_month
    FROM app_events
    WHERE event_type = 'churned' AND event_time IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
