SELECT activity_month, active_users, churned_users, prior_month_active_users,
       coalesce(churn_rate, 0) AS churn_rate
FROM ($monthly_churn)
