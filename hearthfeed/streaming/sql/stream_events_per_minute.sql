SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS minute, count(*) AS events
FROM webhook_events
GROUP BY ALL
