WITH closing AS (SELECT date_trunc('month', max(received_at)) AS cutoff FROM app_events)
SELECT activity_date, activity_month, count(*) AS engagement_events, count(DISTINCT user_id) AS dau
FROM ($engagement)
WHERE received_at < (SELECT cutoff FROM closing)
   OR activity_month + INTERVAL 1 MONTH = (SELECT cutoff FROM closing)
GROUP BY ALL
