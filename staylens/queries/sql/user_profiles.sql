WITH frequency AS (SELECT user_id, count(DISTINCT activity_date) AS days FROM ($engaged) GROUP BY ALL),
favourites AS (
    SELECT user_id, feature
    FROM ($engaged)
    WHERE feature IS NOT NULL
    GROUP BY user_id, feature
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY count(DISTINCT activity_date) DESC, feature
    ) = 1
)
SELECT user_id, first_active_time::DATE AS first_active_date,
       last_active_time::DATE AS last_active_date, coalesce(days, 0) AS active_days,
       feature AS top_feature,
       CASE WHEN last_churned_time IS NOT NULL
                 AND (last_active_time > last_churned_time) IS NOT TRUE THEN 'churned'
            WHEN days IS NULL THEN 'never_active'
            WHEN ($last_day) - last_active_time::DATE >= 45 THEN 'idle'
            ELSE 'active' END AS status
FROM app_users
LEFT JOIN ($stream_user_milestones) USING (user_id)
LEFT JOIN frequency USING (user_id)
LEFT JOIN favourites USING (user_id)
