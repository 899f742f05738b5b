WITH steps AS (SELECT DISTINCT user_id, event_time FROM ($on_time)),
marked AS (
    SELECT *, event_time > INTERVAL 30 MINUTE
              + lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS after_pause
    FROM steps
), numbered AS (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM marked
), visits AS (
    SELECT user_id, min(event_time)::DATE AS session_date,
           (epoch_us(max(event_time)) - epoch_us(min(event_time))) // 1000000 AS seconds
    FROM numbered
    GROUP BY user_id, visit
)
SELECT session_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
       sum(seconds)::BIGINT AS total_seconds
FROM visits
GROUP BY ALL
