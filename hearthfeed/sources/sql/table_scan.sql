SELECT listing.id, transaction_price_current AS price, event.id IS NOT NULL AS event_found, event_type, request_ip,
       (SELECT count(*) FROM classified_images WHERE classified_id = listing.id) AS images,
       (SELECT url FROM classified_images AS image
        WHERE classified_id = listing.id ORDER BY image.position, image.id LIMIT 1) AS cover_url,
       (SELECT count(*) FROM classified_price_history WHERE classified_id = listing.id) AS price_points,
       (SELECT value FROM classified_price_history
        WHERE classified_id = listing.id ORDER BY timestamp DESC LIMIT 1) AS latest_value
FROM classifieds AS listing
LEFT JOIN webhook_events AS event ON event.id = last_webhook_event_id
