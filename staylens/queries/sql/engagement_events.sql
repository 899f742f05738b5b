SELECT user_id, activity_date, activity_month FROM ($engagement)
