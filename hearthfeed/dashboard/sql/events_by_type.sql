SELECT ifnull(event_type, '(none)') AS event_type, count(*) AS events
FROM webhook_events
WHERE received_at > TIMESTAMPTZ '2024-06-10 00:00:00+00' - INTERVAL 2 HOUR
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 20
