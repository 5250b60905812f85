WITH listings AS (
    SELECT * FROM classifieds WHERE meta_last_seen_at >= TIMESTAMPTZ '2024-06-10 00:00:00+00' - INTERVAL 168 HOUR
), logged AS (
    SELECT *
    FROM webhook_events
    WHERE received_at >= TIMESTAMPTZ '2024-06-10 00:00:00+00' - INTERVAL 24 HOUR
       OR id IN (SELECT last_webhook_event_id FROM listings)
)
SELECT (SELECT count(*) FROM classifieds ANTI JOIN listings USING (id)) AS deleted_classifieds,
       (SELECT count(*) FROM webhook_events ANTI JOIN logged USING (id)) AS deleted_webhook_events,
       (SELECT count(*) FROM listings) AS kept_classifieds,
       (SELECT count(*) FROM classified_images SEMI JOIN listings ON classified_id = listings.id) AS kept_images,
       (SELECT count(*) FROM classified_price_history SEMI JOIN listings ON classified_id = id) AS kept_price_points,
       (SELECT count(*) FROM logged) AS kept_webhook_events
