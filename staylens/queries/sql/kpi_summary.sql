WITH last_day AS (SELECT * FROM ($stickiness) ORDER BY activity_date DESC LIMIT 1),
last_month AS (SELECT * FROM ($churn_summary) ORDER BY activity_month DESC LIMIT 1),
means AS ($average_retention)
SELECT (SELECT count(*) FROM app_users) AS total_users,
       (SELECT dau FROM last_day) AS latest_dau,
       (SELECT mau FROM last_day) AS latest_mau,
       (SELECT dau_mau_stickiness FROM last_day) AS latest_dau_mau_stickiness,
       (SELECT average_retention FROM means WHERE months_since_signup = 1)
           AS average_month_1_retention,
       (SELECT average_retention FROM means WHERE months_since_signup = 3)
           AS average_month_3_retention,
       (SELECT churn_rate FROM last_month) AS latest_month_churn_rate,
       (SELECT conversion_from_signup FROM ($activation_funnel)
        WHERE segment = 'All Users' AND stage_order = 3) AS first_key_action_conversion
