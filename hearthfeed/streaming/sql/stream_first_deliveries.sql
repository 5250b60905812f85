SELECT delivery_id, event_type, received_at, sha256(body) AS body_sha256
FROM (SELECT DISTINCT * FROM deliveries)
WHERE event_type IN ('classified-notification', 'classifieds-export') AND strlen(body) <= 10485760
WINDOW same_body AS (PARTITION BY event_type, body ORDER BY received_at, seq, delivery_id)
QUALIFY coalesce(epoch_us(received_at) - epoch_us(lag(received_at) OVER same_body) > 3600000000, true)
