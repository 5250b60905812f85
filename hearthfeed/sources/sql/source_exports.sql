SELECT delivery_id, seq, event_type, received_at, request_ip, remote_ip, sha256(body) AS body_sha256, count(*) AS copies
FROM deliveries
WHERE event_type = 'classifieds-export' AND strlen(body) <= 10485760
GROUP BY ALL
