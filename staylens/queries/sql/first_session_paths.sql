WITH first_sessions AS (SELECT user_id, min(ended_at) AS ended_at FROM ($user_sessions) GROUP BY ALL),
paths AS (
    SELECT user_id,
           array_to_string((list(event_type ORDER BY event_time, event_type))[1:4], '>') AS path
    FROM (SELECT DISTINCT user_id, event_time, event_type FROM ($engaged))
    JOIN first_sessions USING (user_id)
    WHERE event_time <= ended_at
    GROUP BY user_id
)
SELECT path, count(*) AS users, sum(first_key_action)::BIGINT AS key_action_users,
       (20000 * key_action_users // nullif(users, 0) + 1) // 2 / 1e4 AS key_action_rate
FROM paths
JOIN ($event_type_flags) USING (user_id)
GROUP BY path
