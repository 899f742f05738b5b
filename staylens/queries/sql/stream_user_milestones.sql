WITH typed AS (
    SELECT *, event_type IN ('session_start', 'feature_used', 'report_viewed', 'project_updated')
              AS is_engagement
    FROM app_events
    WHERE user_id IS NOT NULL
)
SELECT user_id,
       min(event_time) FILTER (event_type = 'signup') AS signup_time,
       min(event_time) FILTER (event_type = 'onboarding_completed') AS onboarded_time,
       min(event_time) FILTER (event_type = 'first_key_action') AS key_action_time,
       min(event_time) FILTER (is_engagement) AS first_active_time,
       max(event_time) FILTER (is_engagement) AS last_active_time,
       max(event_time) FILTER (event_type = 'churned') AS last_churned_time
FROM typed
GROUP BY user_id
HAVING coalesce(signup_time, onboarded_time, key_action_time, first_active_time, last_churned_time)
       IS NOT NULL
