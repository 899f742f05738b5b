WITH visits AS (SELECT DISTINCT user_id, activity_date AS visited FROM ($engaged)),
calendar AS (
    SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY))::DATE AS activity_date
    FROM visits
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (visited = activity_date) AS dau,
       count(DISTINCT user_id) FILTER (visited > activity_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_30d,
       (20000 * dau // nullif(active_30d, 0) + 1) // 2 / 1e4 AS rolling_stickiness
FROM calendar
LEFT JOIN visits ON visited BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
