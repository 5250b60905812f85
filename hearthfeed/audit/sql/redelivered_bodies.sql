SELECT body_sha256, count(*) AS events, count(error) AS invalid_events, count(DISTINCT request_ip) AS senders,
       first(id ORDER BY received_at, id) AS first_event_id, min(received_at) AS first_at, max(received_at) AS last_at
FROM webhook_events
GROUP BY ALL
HAVING count(*) > 1
