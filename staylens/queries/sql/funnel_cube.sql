SELECT coalesce(nullif(concat_ws(',',
           if(grouping(cohort_month) = 0, 'cohort_month', NULL),
           if(grouping(channel) = 0, 'channel', NULL),
           if(grouping(plan) = 0, 'plan', NULL),
           if(grouping(country) = 0, 'country', NULL)), ''), 'all') AS grouped_by,
       cohort_month, channel, plan, country, count(*) AS users,
       sum(signed_up)::BIGINT AS signed_up, sum(onboarded)::BIGINT AS onboarded,
       sum(first_key_action)::BIGINT AS first_key_action, sum(became_active)::BIGINT AS became_active
FROM ($user_stages)
LEFT JOIN (SELECT user_id, cohort_month FROM ($signup_cohorts)) USING (user_id)
GROUP BY CUBE (cohort_month, channel, plan, country)
HAVING count(*) > 0
