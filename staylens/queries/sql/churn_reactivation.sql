WITH churns AS (
    SELECT user_id, date_trunc('month', event_time)::DATE AS churn_month, min(event_time) AS left_at
    FROM app_events
    WHERE event_type = 'churned' AND user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), delays AS (
    SELECT churn_month, min(activity_date) FILTER (event_time > left_at) - left_at::DATE AS days
    FROM churns
    LEFT JOIN ($engaged) USING (user_id)
    GROUP BY user_id, churn_month, left_at
)
SELECT churn_month, count(*) AS churned_users, count(days) AS returned_users,
       count(*) FILTER (days <= 30) AS returned_within_30_days,
       (20000 * count(days) // nullif(count(*), 0) + 1) // 2 / 1e4 AS return_rate,
       avg(days) AS mean_days_to_return
FROM delays
GROUP BY churn_month
