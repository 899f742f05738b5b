SELECT activity_date,
       count(DISTINCT user_id) FILTER (received_at::DATE <= activity_date) AS first_reported_dau,
       count(DISTINCT user_id) AS final_dau,
       count(*) FILTER (received_at::DATE > activity_date) AS late_rows,
       (20000 * (final_dau - first_reported_dau) // nullif(final_dau, 0) + 1) // 2 / 1e4
           AS missed_share
FROM ($engaged)
GROUP BY activity_date
