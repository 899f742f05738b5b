SELECT *
FROM ($engaged)
WHERE received_at BETWEEN event_time - INTERVAL 72 HOUR AND event_time + INTERVAL 72 HOUR
