WITH targets AS (SELECT *, unnest([1, 3, 6]) AS months_since_signup FROM app_users),
members AS (
    SELECT targets.plan, months_since_signup, (activity_month IS NOT NULL)::INT AS retained,
           coalesce(key_action_time::DATE <= signup_date + 7, false) AS activated
    FROM targets
    LEFT JOIN ($stream_user_milestones) USING (user_id)
    LEFT JOIN ($cohort_activity) USING (user_id, months_since_signup)
    WHERE date_diff('month', signup_date, ($last_day)) > months_since_signup
)
SELECT plan, months_since_signup,
       count(*) FILTER (activated) AS activated_users,
       count(*) FILTER (NOT activated) AS other_users,
       avg(retained) FILTER (activated) AS activated_retention,
       avg(retained) FILTER (NOT activated) AS other_retention,
       activated_retention / nullif(other_retention, 0) AS lift
FROM members
GROUP BY plan, months_since_signup
