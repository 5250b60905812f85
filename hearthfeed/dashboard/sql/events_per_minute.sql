SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS minute, count(*) AS events
FROM webhook_events
WHERE received_at > TIMESTAMPTZ '2024-06-10 00:00:00+00' - INTERVAL 2 HOUR
GROUP BY ALL
ORDER BY ALL
