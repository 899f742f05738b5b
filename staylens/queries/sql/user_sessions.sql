WITH steps AS (SELECT DISTINCT user_id, event_time, event_type, feature FROM ($engaged)),
marked AS (
    SELECT *, event_time > INTERVAL 30 MINUTE
              + lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS after_pause
    FROM steps
), numbered AS (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM marked
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS event_count, count(DISTINCT feature) AS feature_count
FROM numbered
GROUP BY user_id, visit
