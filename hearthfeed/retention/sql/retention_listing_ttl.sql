SELECT id, if(meta_last_seen_at < TIMESTAMPTZ '2024-06-10 00:00:00+00' - INTERVAL 168 HOUR, 'expired', 'kept') AS fate
FROM classifieds
