WITH verdicts AS (
    SELECT 'app_users' AS table_name,
           unnest(['null_signup_date', 'stale_signup_month', 'null_segment', 'no_signup_event'])
               AS check_name,
           unnest([signup_date IS NULL, signup_month <> date_trunc('month', signup_date),
                   channel IS NULL OR plan IS NULL OR country IS NULL, signup IS DISTINCT FROM 1])
               AS fails
    FROM app_users
    LEFT JOIN ($event_type_flags) USING (user_id)
    UNION ALL
    SELECT 'app_events',
           unnest(['null_user_id', 'null_event_time', 'unknown_user', 'unknown_type', 'before_signup',
                   'repeated_event']),
           unnest([log.user_id IS NULL, event_time IS NULL,
                   log.user_id IS NOT NULL AND app_users.user_id IS NULL,
                   (event_type IN ('session_start', 'feature_used', 'report_viewed', 'project_updated',
                                   'signup', 'onboarding_completed', 'first_key_action', 'churned')
                   ) IS NOT TRUE,
                   event_time::DATE < signup_date, copy_no > 1])
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, event_time, event_type, feature) AS copy_no
        FROM app_events
    ) AS log
    LEFT JOIN app_users ON app_users.user_id = log.user_id
), checks(table_name, check_name) AS (
    SELECT 'app_users',
           unnest(['null_signup_date', 'stale_signup_month', 'null_segment', 'no_signup_event'])
    UNION ALL
    SELECT 'app_events',
           unnest(['null_user_id', 'null_event_time', 'unknown_user', 'unknown_type', 'before_signup',
                   'repeated_event'])
)
SELECT check_name, checks.table_name, count(*) FILTER (fails) AS failing_rows,
       count(verdicts.table_name) AS total_rows
FROM checks
LEFT JOIN verdicts USING (check_name)
GROUP BY ALL
