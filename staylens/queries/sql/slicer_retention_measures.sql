WITH members AS (
    SELECT *,
           user_id IN (SELECT user_id FROM ($cohort_activity) WHERE months_since_signup = 1) AS at_1,
           user_id IN (SELECT user_id FROM ($cohort_activity) WHERE months_since_signup = 3) AS at_3
    FROM ($signup_cohorts)
), cohorts AS (
    SELECT coalesce(nullif(concat_ws(',',
               if(grouping(channel) = 0, 'channel', NULL),
               if(grouping(plan) = 0, 'plan', NULL),
               if(grouping(country) = 0, 'country', NULL)), ''), 'all') AS grouped_by,
           channel, plan, country, count(*) AS size,
           (20000 * nullif(count(*) FILTER (at_1), 0) // count(*) + 1) // 2 AS points_1,
           (20000 * nullif(count(*) FILTER (at_3), 0) // count(*) + 1) // 2 AS points_3
    FROM members
    GROUP BY cohort_month, CUBE (channel, plan, country)
)
SELECT grouped_by, channel, plan, country, sum(size)::BIGINT AS users,
       count(points_1) AS month_1_cohorts, count(points_3) AS month_3_cohorts,
       avg(points_1) / 1e4 AS month_1_retention, avg(points_3) / 1e4 AS month_3_retention
FROM cohorts
GROUP BY ALL
