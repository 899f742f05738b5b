WITH histories AS (
    SELECT feature, list(DISTINCT activity_month) AS months
    FROM ($engaged)
    WHERE feature IS NOT NULL
    GROUP BY feature, user_id
)
SELECT activity_month, feature, count(*) AS users,
       count(*) FILTER (activity_month = list_min(months)) AS first_time_users,
       count(*) FILTER (list_contains(months, (activity_month - INTERVAL 1 MONTH)::DATE))
           AS retained_users,
       (20000 * count(*) // nullif(mau, 0) + 1) // 2 / 1e4 AS adoption_rate
FROM (SELECT *, unnest(months) AS activity_month FROM histories)
JOIN ($monthly_active_users) USING (activity_month)
GROUP BY activity_month, feature, mau
