WITH memberships AS (
    SELECT user_id, unnest(['channel', 'plan', 'country']) AS dimension,
           unnest([channel, plan, country]) AS segment
    FROM app_users
), counts AS (
    SELECT dimension, segment, date_trunc('month', event_time)::DATE AS activity_month,
           count(DISTINCT user_id) FILTER (event_type IN (SELECT event_type FROM ($engaged)))
               AS active_users,
           count(DISTINCT user_id) FILTER (event_type = 'churned') AS churned_users
    FROM memberships
    JOIN app_events USING (user_id)
    WHERE event_time IS NOT NULL
    GROUP BY dimension, segment, activity_month
)
SELECT dimension, segment, activity_month, active_users,
       lag(active_users) OVER (PARTITION BY dimension, segment ORDER BY activity_month)
           AS prior_month_active_users,
       churned_users,
       (20000 * churned_users // nullif(prior_month_active_users, 0) + 1) // 2 / 1e4 AS churn_rate
FROM counts
WHERE active_users > 0
