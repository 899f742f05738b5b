SELECT user_id, activity_date AS last_active_date, activity_date + 45 AS alert_date,
       lead(activity_date) OVER (PARTITION BY user_id ORDER BY activity_date) AS returned_date
FROM (SELECT DISTINCT user_id, activity_date FROM ($engaged))
QUALIFY alert_date <= ($last_day) AND (returned_date <= alert_date) IS NOT TRUE
