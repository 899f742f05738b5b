WITH cohorts AS (
    SELECT cohort_month, count(*) AS n, count(activity_month) AS kept,
           count(*) FILTER (onboarded_time < cohort_month + INTERVAL 2 MONTH) AS onboarded,
           count(*) FILTER (key_action_time < cohort_month + INTERVAL 2 MONTH) AS activated
    FROM (SELECT *, 1 AS months_since_signup FROM ($signup_cohorts))
    LEFT JOIN ($stream_user_milestones) USING (user_id)
    LEFT JOIN ($cohort_activity) USING (user_id, cohort_month, months_since_signup)
    WHERE cohort_month + INTERVAL 2 MONTH <= ($last_day)
    GROUP BY cohort_month
), compared AS (
    SELECT *, sum(n) OVER earlier AS base_n, sum(kept) OVER earlier AS base_kept,
           (kept + base_kept) / (n + base_n) AS p
    FROM cohorts
    WINDOW earlier AS (ORDER BY cohort_month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
)
SELECT cohort_month, n AS cohort_users,
       (20000 * onboarded // n + 1) // 2 / 1e4 AS onboarding_rate,
       (20000 * activated // n + 1) // 2 / 1e4 AS key_action_rate,
       (20000 * kept // n + 1) // 2 / 1e4 AS month_1_retention,
       (20000 * base_kept // base_n + 1) // 2 / 1e4 AS baseline_retention,
       (kept / n - base_kept / base_n) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / base_n)), 0) AS shift,
       CASE WHEN shift > 3 THEN 'rise' WHEN shift < -3 THEN 'drop'
            WHEN shift IS NOT NULL THEN 'steady' END AS signal
FROM compared
