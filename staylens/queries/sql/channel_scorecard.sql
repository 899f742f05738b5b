WITH members AS (
    SELECT channel, first_key_action, churned,
           date_diff('month', signup_date, ($last_day)) > 1 AS is_observed,
           user_id IN (SELECT user_id FROM ($cohort_activity) WHERE months_since_signup = 1) AS came
    FROM app_users
    LEFT JOIN ($event_type_flags) USING (user_id)
), counts AS (
    SELECT channel, count(*) AS n, count(*) FILTER (first_key_action = 1) AS hits,
           count(*) FILTER (churned = 1) AS gone, count(*) FILTER (is_observed) AS observed,
           count(*) FILTER (is_observed AND came) AS stayed, hits / n AS p, 1.96::DOUBLE AS z
    FROM members
    GROUP BY channel
), limits AS (
    SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM counts
)
SELECT channel, n AS users, (20000 * hits // nullif(n, 0) + 1) // 2 / 1e4 AS key_action_rate,
       abs(round(centre - margin, 4)) AS key_action_low, round(centre + margin, 4) AS key_action_high,
       (20000 * stayed // nullif(observed, 0) + 1) // 2 / 1e4 AS month_1_retention,
       (20000 * gone // nullif(n, 0) + 1) // 2 / 1e4 AS churned_share
FROM limits
