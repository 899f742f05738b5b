SELECT user_id, min(received_at) FILTER (event_type = 'signup') AS signup_received_at,
       signup_received_at + INTERVAL 24 HOUR AS nudge_at
FROM app_events
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING nudge_at < (SELECT max(received_at) FROM app_events)
   AND (min(received_at) FILTER (event_type = 'onboarding_completed') <= nudge_at) IS NOT TRUE
