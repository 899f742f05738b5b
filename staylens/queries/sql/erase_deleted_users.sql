SELECT date_trunc('month', event_time)::DATE AS event_month,
       count(*) FILTER (is_deleted IS NOT TRUE) AS rows_kept,
       count(*) FILTER (is_deleted) AS rows_erased,
       count(DISTINCT user_id) FILTER (is_deleted) AS users_erased
FROM app_events
LEFT JOIN ($deciding_updates) USING (user_id)
GROUP BY ALL
