WITH visits AS (SELECT DISTINCT user_id, activity_date AS day FROM ($engaged)),
starts AS (SELECT * FROM visits EXCEPT SELECT user_id, day + 1 FROM visits),
ends AS (SELECT * FROM visits EXCEPT SELECT user_id, day - 1 FROM visits),
runs AS (
    SELECT user_id, starts.day AS opened, min(ends.day) AS closed, (closed - opened + 1)::INT AS days
    FROM starts
    JOIN ends USING (user_id)
    WHERE ends.day >= starts.day
    GROUP BY user_id, starts.day
)
SELECT user_id, count(*) AS streaks, max(days) AS longest_streak,
       first(opened ORDER BY days DESC, opened) AS longest_streak_start,
       coalesce(max(days) FILTER (closed = ($last_day)), 0) AS current_streak
FROM runs
GROUP BY user_id
