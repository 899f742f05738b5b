WITH stages AS ($user_stages),
counts AS (
    SELECT 'All Users' AS segment,
           [sum(signed_up), sum(onboarded), sum(first_key_action), sum(became_active)] AS reached
    FROM stages
    UNION ALL
    SELECT channel, [sum(signed_up), sum(onboarded), sum(first_key_action), sum(became_active)]
    FROM stages
    WHERE channel <> 'All Users'
    GROUP BY channel
), steps AS (
    SELECT segment, unnest([1, 2, 3, 4]) AS stage_order,
           unnest(['Signed up', 'Completed onboarding', 'First key action', 'Became active']) AS stage,
           unnest([coalesce(size, 0)::BIGINT FOR size IN reached]) AS users, reached[1] AS base
    FROM counts
)
SELECT segment, stage_order, stage, users,
       coalesce((20000 * users // nullif(base, 0) + 1) // 2 / 1e4, 0) AS conversion_from_signup,
       coalesce(sign(base - users) * ((20000 * abs(base - users) // nullif(base, 0) + 1) // 2) / 1e4, 1)
           AS dropoff_rate_from_signup
FROM steps
