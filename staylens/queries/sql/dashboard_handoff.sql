WITH totals AS (
    FROM ($export_metrics)
    UNION ALL SELECT 'activity_calendar', count(*), sum(dau) FROM ($activity_calendar)
    UNION ALL SELECT 'monthly_new_users', count(*), sum(new_users) FROM ($monthly_new_users)
    UNION ALL SELECT 'segment_retention', count(*), sum(active_users) FROM ($segment_retention)
), gaps(table_name, null_cells) AS (
    SELECT 'daily_active_users', count(*) - count(dau_mau_stickiness) FROM ($stickiness)
    UNION ALL SELECT 'cohort_retention_matrix',
                     count(DISTINCT cohort_month) * count(DISTINCT months_since_signup) - count(*)
              FROM ($cohort_retention)
    UNION ALL SELECT 'churn_summary', count(*) - count(prior_month_active_users)
              FROM ($churn_summary)
    UNION ALL SELECT 'dashboard_summary', 8 - list_count([*COLUMNS(*)]) FROM ($kpi_summary)
    UNION ALL SELECT 'monthly_new_users', count(*) - count(channel) FROM ($monthly_new_users)
    UNION ALL SELECT 'segment_retention',
                     3 * count(*) - count(channel) - count(plan) - count(country)
              FROM ($segment_retention)
)
SELECT table_name || '.csv' AS file_name, row_count, coalesce(null_cells, 0)::BIGINT AS null_cells,
       coalesce(control_total, 0)::BIGINT AS control_total
FROM totals
LEFT JOIN gaps USING (table_name)
