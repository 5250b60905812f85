SELECT DISTINCT delivery_id, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM deliveries
WHERE event_type IN ('classified-notification', 'classifieds-export') AND strlen(body) <= 10485760
