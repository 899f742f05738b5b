SELECT user_id, activity_month FROM ($engaged) GROUP BY ALL
