WITH summary AS (SELECT COLUMNS(*)::DOUBLE FROM ($kpi_summary)),
overall AS (SELECT * FROM ($activation_funnel) WHERE segment = 'All Users'),
extremes AS ($segment_extremes),
facts AS (
    SELECT metric, NULL::VARCHAR AS segment, value
    FROM summary UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
    UNION ALL SELECT 'recent_month_1_retention', NULL, average_retention
              FROM ($recent_cohort_retention)
    UNION ALL SELECT 'onboarding_rate', NULL, conversion_from_signup FROM overall WHERE stage_order = 2
    UNION ALL SELECT 'key_action_dropoff', NULL, dropoff_rate_from_signup
              FROM overall WHERE stage_order = 3
    UNION ALL SELECT 'weakest_channel', weakest_segment, weakest_conversion FROM extremes
    UNION ALL SELECT 'strongest_channel', strongest_segment, strongest_conversion FROM extremes
)
SELECT *, if(metric IN ('total_users', 'latest_dau', 'latest_mau'),
             format('{:,}', value::BIGINT), format('{:.1f}%', value * 100)) AS display
FROM facts
