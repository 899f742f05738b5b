SELECT activity_month,
       coalesce(nullif(concat_ws(',',
           if(grouping(channel) = 0, 'channel', NULL),
           if(grouping(plan) = 0, 'plan', NULL),
           if(grouping(country) = 0, 'country', NULL)), ''), 'all') AS grouped_by,
       channel, plan, country,
       count(DISTINCT user_id) AS mau,
       count(DISTINCT (user_id, activity_date)) AS user_days,
       (20000 * user_days // nullif(mau, 0) + 1) // 2 / 1e4 AS days_per_user
FROM ($engaged)
JOIN app_users USING (user_id)
GROUP BY activity_month, CUBE (channel, plan, country)
