WITH targets AS (SELECT *, unnest([1, 7, 30, 90]) AS day_n FROM app_users)
SELECT date_trunc('month', signup_date)::DATE AS cohort_month, day_n,
       count(DISTINCT user_id) AS eligible_users,
       count(DISTINCT user_id) FILTER (activity_date = signup_date + day_n) AS on_day_users,
       count(DISTINCT user_id) FILTER (activity_date >= signup_date + day_n) AS on_or_after_users,
       (20000 * on_day_users // nullif(eligible_users, 0) + 1) // 2 / 1e4 AS on_day_rate,
       (20000 * on_or_after_users // nullif(eligible_users, 0) + 1) // 2 / 1e4 AS on_or_after_rate
FROM targets
LEFT JOIN ($engaged) USING (user_id)
WHERE signup_date + day_n <= ($last_day)
GROUP BY cohort_month, day_n
