WITH histories AS (SELECT list(activity_month) AS months FROM ($monthly_activity) GROUP BY user_id),
calendar AS (
    SELECT unnest(generate_series(min(activity_month), max(activity_month), INTERVAL 1 MONTH))::DATE
           AS activity_month
    FROM ($monthly_activity)
), states AS (
    SELECT activity_month,
           list_min(months) = activity_month AS is_first,
           list_contains(months, activity_month) AS is_here,
           list_contains(months, (activity_month - INTERVAL 1 MONTH)::DATE) AS was_here
    FROM calendar
    JOIN histories ON list_min(months) <= activity_month
)
SELECT activity_month,
       count(*) FILTER (is_here) AS mau,
       count(*) FILTER (is_first) AS new_users,
       count(*) FILTER (is_here AND was_here) AS retained_users,
       count(*) FILTER (is_here AND NOT was_here AND NOT is_first) AS resurrected_users,
       count(*) FILTER (was_here AND NOT is_here) AS lapsed_users
FROM states
GROUP BY ALL
