SELECT activity_month, active_users,
       (SELECT max(dau) FROM ($stickiness) AS days WHERE days.activity_month = churn.activity_month)
           AS peak_dau,
       (SELECT count(*) FROM ($signup_cohorts) WHERE cohort_month = churn.activity_month) AS new_users,
       churn_rate,
       (SELECT month_1 FROM ($retention_milestones) WHERE cohort_month = churn.activity_month)
           AS month_1_retention
FROM ($monthly_churn) AS churn
