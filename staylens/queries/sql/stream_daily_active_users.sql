SELECT activity_date, count(DISTINCT user_id) AS dau FROM ($on_time) GROUP BY ALL
