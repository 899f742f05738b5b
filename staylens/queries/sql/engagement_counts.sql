SELECT user_id, engagement_events, became_active FROM ($event_type_flags)
