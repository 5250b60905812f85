SELECT received_at, event_type, request_ip, body_sha256, error
FROM webhook_events
ORDER BY received_at DESC, id DESC
LIMIT 50
