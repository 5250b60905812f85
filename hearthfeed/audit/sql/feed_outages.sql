SELECT event_type,
       lag(received_at) OVER (PARTITION BY event_type ORDER BY received_at) AS silent_from,
       received_at AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS seconds
FROM (SELECT DISTINCT ifnull(event_type, '(none)') AS event_type, received_at FROM webhook_events)
QUALIFY seconds > 300
