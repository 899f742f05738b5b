WITH progress AS (
    SELECT funnel_name, list(DISTINCT stage_order) AS reached
    FROM funnel_stages
    JOIN app_events USING (event_type)
    WHERE user_id IS NOT NULL
      AND (funnel_stages.feature IS NULL OR funnel_stages.feature = app_events.feature)
    GROUP BY funnel_name, user_id
), stages AS (
    SELECT DISTINCT funnel_name, stage_order,
           list_sort(list(stage_order) OVER (PARTITION BY funnel_name ORDER BY stage_order)) AS so_far
    FROM funnel_stages
), counts AS (
    SELECT funnel_name, stage_order,
           count(*) FILTER (list_contains(reached, stage_order)) AS users,
           count(*) FILTER (list_has_all(reached, so_far)) AS cumulative_users,
           count(*) FILTER (list_contains(reached, so_far[1])) AS entered
    FROM stages
    LEFT JOIN progress USING (funnel_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (entered),
       coalesce((20000 * cumulative_users // nullif(entered, 0) + 1) // 2 / 1e4, 0) AS conversion
FROM counts
