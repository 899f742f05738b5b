WITH histories AS (SELECT list(DISTINCT activity_date) AS days FROM ($engaged) GROUP BY user_id),
trials AS (
    SELECT *, unnest([7, 14, 30, 45, 60, 90]) AS idle_days
    FROM (SELECT days, unnest(days) AS seen FROM histories)
), silences AS (
    SELECT idle_days, list_min([other - seen FOR other IN days IF other > seen]) AS gap
    FROM trials
    WHERE seen + idle_days + 90 <= ($last_day)
)
SELECT idle_days, count(*) AS pauses, count(*) FILTER (gap <= idle_days + 90) AS ended,
       (20000 * ended // pauses + 1) // 2 / 1e4 AS return_rate
FROM silences
WHERE (gap <= idle_days) IS NOT TRUE
GROUP BY idle_days
