WITH steps AS (
    SELECT channel, unnest(['onboarding_completed', 'first_key_action']) AS stage,
           epoch_us(unnest([onboarded_time, key_action_time])) - epoch_us(signup_time) AS micros
    FROM app_users
    JOIN ($stream_user_milestones) USING (user_id)
), sorted AS (
    SELECT channel, stage, count(*) AS users, list_sort(list(greatest(micros, 0) // 1000000)) AS waits
    FROM steps
    WHERE micros IS NOT NULL
    GROUP BY channel, stage
)
SELECT channel, stage, users, waits[(users + 1) // 2] AS median_seconds,
       waits[(9 * users + 9) // 10] AS p90_seconds
FROM sorted
