WITH app_users AS (SELECT * FROM ($read_users) WHERE status = 'ok'),
app_events AS (
    SELECT user_id, event_time, event_type, feature FROM ($read_events) WHERE status = 'ok'
)
SELECT * FROM ($kpi_summary)
