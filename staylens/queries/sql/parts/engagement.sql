SELECT *, event_time::DATE AS activity_date, date_trunc('month', event_time)::DATE AS activity_month
FROM app_events
WHERE event_time IS NOT NULL
  AND event_type IN ('session_start', 'feature_used', 'report_viewed', 'project_updated')
