WITH app_events AS (
    SELECT user_id, ts AS event_time, 'feature_used' AS event_type
    FROM events
    WHERE events.event_type IN ('click', 'view', 'purchase')
)
SELECT * FROM ($stickiness)
