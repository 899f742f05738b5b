SELECT user_id,
       bool_or(event_type = 'signup')::INT AS signup,
       bool_or(event_type = 'onboarding_completed')::INT AS onboarding_completed,
       bool_or(event_type = 'first_key_action')::INT AS first_key_action,
       bool_or(event_type = 'churned')::INT AS churned,
       bool_or(event_type = 'session_start')::INT AS session_start,
       bool_or(event_type = 'feature_used')::INT AS feature_used,
       bool_or(event_type = 'report_viewed')::INT AS report_viewed,
       bool_or(event_type = 'project_updated')::INT AS project_updated,
       count(*) FILTER (
           event_type IN ('session_start', 'feature_used', 'report_viewed', 'project_updated')
       ) AS engagement_events,
       (engagement_events > 0)::INT AS became_active
FROM app_events
WHERE user_id IS NOT NULL AND event_type IS NOT NULL
GROUP BY user_id
