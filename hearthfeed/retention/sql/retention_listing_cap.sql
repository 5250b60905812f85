WITH aged AS (
    SELECT *, meta_last_seen_at < TIMESTAMPTZ '2024-06-10 00:00:00+00' - INTERVAL 168 HOUR AS expired FROM classifieds
)
SELECT id,
       CASE WHEN expired THEN 'expired'
            WHEN row_number() OVER (PARTITION BY expired ORDER BY last_received_at DESC, id DESC)
                 <= ceil(count(*) OVER () / 3) THEN 'kept'
            ELSE 'over_cap' END AS fate
FROM aged
