WITH active AS (SELECT * FROM ($monthly_active_users) WHERE mau > 0),
gone AS (SELECT * FROM ($monthly_churned_users) WHERE churned_users > 0),
months AS (
    SELECT activity_month, coalesce(mau, 0) AS active_users,
           coalesce(churned_users, 0) AS churned_users
    FROM active
    FULL JOIN gone USING (activity_month)
)
SELECT months.*, (20000 * churned_users // nullif(mau, 0) + 1) // 2 / 1e4 AS churn_rate
FROM months
ASOF LEFT JOIN active ON months.activity_month > active.activity_month
