WITH dropped AS (SELECT * FROM ($event_type_flags) WHERE signup = 1 AND first_key_action = 0),
last_steps AS (
    SELECT *
    FROM ($engaged)
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY event_time DESC, event_type, feature NULLS LAST
    ) = 1
)
SELECT onboarding_completed AS onboarded, event_type AS last_event_type, feature AS last_feature,
       count(*) AS users,
       (20000 * count(*) // nullif((SELECT count(*) FROM dropped), 0) + 1) // 2 / 1e4 AS share
FROM dropped
LEFT JOIN last_steps USING (user_id)
GROUP BY onboarding_completed, event_type, feature
