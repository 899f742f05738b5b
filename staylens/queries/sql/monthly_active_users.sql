SELECT activity_month, count(DISTINCT user_id) AS mau FROM ($engagement) GROUP BY ALL
