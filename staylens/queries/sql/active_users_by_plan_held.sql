WITH changes AS (
    SELECT *
    FROM user_updates
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY update_id DESC) = 1
), held AS (
    SELECT visit.user_id, activity_month,
           if(changed_at IS NULL, app_users.plan, changes.plan) AS plan,
           coalesce(is_deleted, app_users.user_id IS NULL) AS is_left_out
    FROM ($engaged) AS visit
    ASOF LEFT JOIN changes ON changes.user_id = visit.user_id AND event_time >= changed_at
    LEFT JOIN app_users ON app_users.user_id = visit.user_id
)
SELECT activity_month, plan, count(DISTINCT user_id) AS active_users, count(*) AS engagement_events
FROM held
WHERE NOT is_left_out
GROUP BY ALL
