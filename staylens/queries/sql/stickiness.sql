SELECT *, (20000 * dau // nullif(mau, 0) + 1) // 2 / 1e4 AS dau_mau_stickiness
FROM (
    SELECT DISTINCT
           activity_date, count(user_id) OVER (PARTITION BY activity_date) AS dau,
           activity_month, count(DISTINCT user_id) OVER (PARTITION BY activity_month) AS mau
    FROM (SELECT DISTINCT * FROM ($engagement_events))
)
