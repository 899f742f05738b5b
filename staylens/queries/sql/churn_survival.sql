WITH lives AS (
    SELECT plan, min(event_time)::DATE AS churned_on,
           (coalesce(churned_on, ($last_day)) - signup_date)::INT AS days
    FROM app_users
    LEFT JOIN app_events ON app_events.user_id = app_users.user_id AND event_type = 'churned'
                        AND event_time::DATE >= signup_date
    WHERE signup_date <= ($last_day)
    GROUP BY app_users.user_id, plan, signup_date
), steps AS (
    SELECT step.plan, step.days AS tenure_days, count(*) AS at_risk,
           count(churned_on) FILTER (lives.days = step.days) AS churned_users
    FROM (SELECT DISTINCT plan, days FROM lives WHERE churned_on IS NOT NULL) AS step
    JOIN lives ON lives.plan IS NOT DISTINCT FROM step.plan AND lives.days >= step.days
    GROUP BY ALL
)
SELECT *, product(1 - churned_users / at_risk) OVER (PARTITION BY plan ORDER BY tenure_days)
          AS survival
FROM steps
