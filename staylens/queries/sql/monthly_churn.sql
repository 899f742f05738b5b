WITH months AS ($monthly_active_users),
counts AS (
    SELECT this.activity_month, this.mau AS active_users, earlier.mau AS prior_month_active_users,
           coalesce(gone.churned_users, 0) AS churned_users
    FROM months AS this
    ASOF LEFT JOIN months AS earlier ON this.activity_month > earlier.activity_month
    LEFT JOIN ($monthly_churned_users) AS gone ON gone.activity_month = this.activity_month
)
SELECT *, (20000 * churned_users // nullif(prior_month_active_users, 0) + 1) // 2 / 1e4 AS churn_rate
FROM counts
