SELECT user_id, activity_month, count(DISTINCT activity_date)::INT AS active_days,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM ($engaged)
GROUP BY ALL
