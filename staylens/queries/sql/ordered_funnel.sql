WITH fortnights AS (
    SELECT channel, signup_time,
           list(event_time) FILTER (event_type = 'onboarding_completed') AS onboardings,
           list(event_time) FILTER (event_type = 'first_key_action') AS key_actions,
           list(event_time) FILTER (event_type IN (SELECT event_type FROM ($engaged))) AS visits
    FROM app_users
    JOIN ($stream_user_milestones) USING (user_id)
    JOIN app_events USING (user_id)
    WHERE event_time BETWEEN signup_time AND signup_time + INTERVAL 336 HOUR
    GROUP BY user_id, channel, signup_time
), onboarded AS (SELECT *, list_min(onboardings) AS second_at FROM fortnights),
activated AS (SELECT *, list_min([t FOR t IN key_actions IF t >= second_at]) AS third_at FROM onboarded),
active AS (SELECT *, list_min([t FOR t IN visits IF t >= third_at]) AS fourth_at FROM activated),
counts AS (
    SELECT channel, unnest([1, 2, 3, 4]) AS stage_order,
           unnest([count(*), count(second_at), count(third_at), count(fourth_at)]) AS users,
           unnest([NULL, count(*), count(second_at), count(third_at)]) AS previous
    FROM active
    GROUP BY channel
)
SELECT channel, stage_order, users,
       (20000 * users // nullif(previous, 0) + 1) // 2 / 1e4 AS conversion_from_previous
FROM counts
