SELECT id,
       CASE WHEN id IN (SELECT last_webhook_event_id FROM classifieds) THEN 'referenced'
            WHEN received_at < TIMESTAMPTZ '2024-06-10 00:00:00+00' - INTERVAL 24 HOUR THEN 'expired'
            ELSE 'kept' END AS fate
FROM webhook_events
