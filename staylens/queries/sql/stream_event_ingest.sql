SELECT event_time::DATE AS event_date, event_type, count(*) AS event_count,
       count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT user_id, event_time, event_type, feature FROM app_events)
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL
GROUP BY ALL
