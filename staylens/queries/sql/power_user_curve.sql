WITH frequencies AS (
    SELECT activity_month, count(DISTINCT activity_date)::INT AS active_days
    FROM ($engaged)
    GROUP BY activity_month, user_id
), counts AS (
    SELECT DISTINCT activity_month, active_days,
           count(*) OVER (PARTITION BY activity_month, active_days) AS users,
           count(*) OVER (PARTITION BY activity_month ORDER BY active_days DESC) AS users_at_least,
           count(*) OVER (PARTITION BY activity_month) AS mau
    FROM frequencies
)
SELECT * EXCLUDE (mau), (20000 * users_at_least // nullif(mau, 0) + 1) // 2 / 1e4 AS share_at_least
FROM counts
