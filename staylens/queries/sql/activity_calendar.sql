WITH calendar AS (
    SELECT unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE AS day
    FROM ($engagement)
)
SELECT day AS calendar_date, date_trunc('month', day)::DATE AS calendar_month,
       coalesce(dau, 0) AS dau, coalesce(mau, 0) AS mau
FROM calendar
LEFT JOIN ($daily_active_users) ON activity_date = day
LEFT JOIN ($monthly_active_users) ON activity_month = date_trunc('month', day)
