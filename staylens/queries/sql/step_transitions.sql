WITH steps AS (
    SELECT DISTINCT user_id, event_time, event_type,
           list_position(['signup', 'onboarding_completed', 'first_key_action', 'session_start',
                          'feature_used', 'report_viewed', 'project_updated', 'churned'],
                         event_type) AS place
    FROM app_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND place > 0
), moves AS (
    SELECT user_id, event_type AS from_step,
           lead(event_type, 1, 'end') OVER (PARTITION BY user_id ORDER BY event_time, place) AS to_step,
           count(*) OVER (PARTITION BY event_type) AS leaving
    FROM steps
)
SELECT from_step, to_step, count(*) AS transitions, count(DISTINCT user_id) AS users,
       (20000 * count(*) // nullif(leaving, 0) + 1) // 2 / 1e4 AS share
FROM moves
GROUP BY from_step, to_step, leaving
