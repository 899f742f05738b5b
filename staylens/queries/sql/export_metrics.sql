SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'daily_active_users', count(*), sum(dau) FROM ($stickiness)
    UNION ALL SELECT 'monthly_active_users', count(*), sum(mau) FROM ($monthly_active_users)
    UNION ALL SELECT 'cohort_retention', count(*), sum(active_users) FROM ($cohort_retention)
    UNION ALL SELECT 'cohort_retention_matrix', count(DISTINCT cohort_month), count(*)
              FROM ($cohort_retention)
    UNION ALL SELECT 'churn_summary', count(*), sum(churned_users) FROM ($churn_summary)
    UNION ALL SELECT 'dropoff_funnel', count(*), sum(users) FROM ($activation_funnel)
    UNION ALL SELECT 'dashboard_summary', 1, count(*) FROM app_users
) AS written(table_name, row_count, total)
