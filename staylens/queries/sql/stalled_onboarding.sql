SELECT user_id, signup_time, onboarded_time
FROM ($stream_user_milestones)
WHERE signup_time + INTERVAL 24 HOUR <= (SELECT max(event_time) FROM app_events)
  AND (onboarded_time <= signup_time + INTERVAL 24 HOUR) IS NOT TRUE
