WITH members AS (SELECT user_id, date_trunc('week', signup_date)::DATE AS cohort_week FROM app_users),
member_weeks AS (
    SELECT *, unnest(generate_series(cohort_week, ($last_day), INTERVAL 7 DAY))::DATE AS monday
    FROM members
), visits AS (
    SELECT DISTINCT user_id, date_trunc('week', activity_date)::DATE AS monday, 1 AS came
    FROM ($engaged)
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since_signup,
       count(*) AS cohort_users, count(came) AS active_users,
       (20000 * count(came) // nullif(count(*), 0) + 1) // 2 / 1e4 AS retention_rate
FROM member_weeks
LEFT JOIN visits USING (user_id, monday)
GROUP BY cohort_week, monday
