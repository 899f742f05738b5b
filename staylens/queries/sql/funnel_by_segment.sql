SELECT channel, users AS signed_up_users, onboarded AS onboarded_users,
       first_key_action AS first_key_action_users, became_active AS active_users,
       (20000 * onboarded // nullif(users, 0) + 1) // 2 / 1e4 AS onboarding_rate,
       (20000 * first_key_action // nullif(users, 0) + 1) // 2 / 1e4 AS key_action_rate,
       (20000 * became_active // nullif(users, 0) + 1) // 2 / 1e4 AS activation_rate,
       (20000 * (users - first_key_action) // nullif(users, 0) + 1) // 2 / 1e4
           AS dropoff_before_key_action
FROM ($funnel_cube)
WHERE grouped_by = 'channel'
