SELECT user_id, channel, plan, country,
       coalesce(signup, 0) AS signed_up, coalesce(onboarding_completed, 0) AS onboarded,
       coalesce(first_key_action, 0) AS first_key_action, coalesce(became_active, 0) AS became_active
FROM app_users
LEFT JOIN ($event_type_flags) USING (user_id)
