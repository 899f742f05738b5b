SELECT 'daily_active_users' AS table_name, activity_date::VARCHAR AS row_key, dau::DOUBLE AS value
FROM ($stickiness)
UNION ALL SELECT 'monthly_active_users', activity_month::VARCHAR, mau FROM ($monthly_active_users)
UNION ALL SELECT 'cohort_retention', cohort_month || '|' || months_since_signup, retention_rate
          FROM ($cohort_retention)
UNION ALL SELECT 'churn_summary', activity_month::VARCHAR, churn_rate FROM ($churn_summary)
UNION ALL SELECT 'dropoff_funnel', segment || '|' || stage_order, users FROM ($activation_funnel)
