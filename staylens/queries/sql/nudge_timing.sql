WITH trials AS (
    SELECT *, unnest([1, 6, 12, 24, 48, 72, 168]) AS delay_hours
    FROM ($stream_user_milestones)
    WHERE signup_time + INTERVAL 14 DAY <= (SELECT max(event_time) FROM app_events)
), verdicts AS (
    SELECT delay_hours,
           (onboarded_time <= signup_time + to_hours(delay_hours)) IS NOT TRUE AS is_nudged,
           onboarded_time <= signup_time + INTERVAL 14 DAY AS onboards
    FROM trials
)
SELECT delay_hours, count(*) FILTER (is_nudged) AS nudged_users,
       (20000 * nudged_users // count(*) + 1) // 2 / 1e4 AS nudged_share,
       (20000 * count(*) FILTER (is_nudged AND onboards) // nullif(nudged_users, 0) + 1) // 2 / 1e4
           AS needless_share
FROM verdicts
GROUP BY delay_hours
