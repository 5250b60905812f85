WITH settings AS (
    SELECT listing_days, unnest([0, 6, 24, 72]) AS event_hours FROM (VALUES (0), (1), (3), (7)) AS ages(listing_days)
), kept AS (
    SELECT settings.*, last_webhook_event_id
    FROM settings
    JOIN classifieds
      ON listing_days = 0 OR meta_last_seen_at >= TIMESTAMPTZ '2024-06-10 00:00:00+00' - to_hours(24 * listing_days)
), spared AS (
    SELECT listing_days, event_hours, count(last_webhook_event_id) AS listings_kept, list(last_webhook_event_id) AS ids
    FROM settings
    LEFT JOIN kept USING (listing_days, event_hours)
    GROUP BY ALL
)
SELECT listing_days, event_hours, listings_kept,
       count(id) AS events_kept, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM spared
LEFT JOIN webhook_events
  ON event_hours = 0
  OR received_at >= TIMESTAMPTZ '2024-06-10 00:00:00+00' - to_hours(event_hours)
  OR list_contains(ids, id)
GROUP BY ALL
