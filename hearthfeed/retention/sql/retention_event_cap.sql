WITH aged AS (
    SELECT id, received_at,
           CASE WHEN id IN (SELECT last_webhook_event_id FROM classifieds) THEN 'referenced'
                WHEN received_at < TIMESTAMPTZ '2024-06-10 00:00:00+00' - INTERVAL 24 HOUR THEN 'expired' END AS settled
    FROM webhook_events
)
SELECT id,
       CASE WHEN settled IS NOT NULL THEN settled
            WHEN row_number() OVER (PARTITION BY settled ORDER BY received_at DESC, id DESC)
                 <= ceil(count(*) OVER () / 30) THEN 'kept'
            ELSE 'over_cap' END AS fate
FROM aged
