SELECT cohort_month, strftime(cohort_month, '%Y-%m') AS cohort_label,
       max(retention_rate) FILTER (months_since_signup = 0) AS month_0,
       max(retention_rate) FILTER (months_since_signup = 1) AS month_1,
       max(retention_rate) FILTER (months_since_signup = 2) AS month_2,
       max(retention_rate) FILTER (months_since_signup = 3) AS month_3,
       max(retention_rate) FILTER (months_since_signup = 4) AS month_4,
       max(retention_rate) FILTER (months_since_signup = 5) AS month_5,
       max(retention_rate) FILTER (months_since_signup = 6) AS month_6,
       max(retention_rate) FILTER (months_since_signup = 7) AS month_7,
       max(retention_rate) FILTER (months_since_signup = 8) AS month_8,
       max(retention_rate) FILTER (months_since_signup = 9) AS month_9,
       max(retention_rate) FILTER (months_since_signup = 10) AS month_10,
       max(retention_rate) FILTER (months_since_signup = 11) AS month_11,
       max(retention_rate) FILTER (months_since_signup = 12) AS month_12,
       max(retention_rate) FILTER (months_since_signup = 13) AS month_13,
       max(retention_rate) FILTER (months_since_signup = 14) AS month_14,
       max(retention_rate) FILTER (months_since_signup = 15) AS month_15,
       max(retention_rate) FILTER (months_since_signup = 16) AS month_16,
       max(retention_rate) FILTER (months_since_signup = 17) AS month_17,
       max(retention_rate) FILTER (months_since_signup = 18) AS month_18,
       max(retention_rate) FILTER (months_since_signup = 19) AS month_19,
       max(retention_rate) FILTER (months_since_signup = 20) AS month_20,
       max(retention_rate) FILTER (months_since_signup = 21) AS month_21,
       max(retention_rate) FILTER (months_since_signup = 22) AS month_22,
       max(retention_rate) FILTER (months_since_signup = 23) AS month_23,
       max(retention_rate) FILTER (months_since_signup = 24) AS month_24,
       max(retention_rate) FILTER (months_since_signup = 25) AS month_25,
       max(retention_rate) FILTER (months_since_signup = 26) AS month_26,
       max(retention_rate) FILTER (months_since_signup = 27) AS month_27
FROM ($cohort_retention)
GROUP BY cohort_month
