SELECT max(event_time)::DATE FROM app_events
