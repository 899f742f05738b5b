SELECT activity_date, count(DISTINCT user_id) AS dau FROM ($engagement) GROUP BY ALL
