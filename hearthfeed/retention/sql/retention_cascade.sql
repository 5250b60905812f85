WITH children AS (
    SELECT classified_id, true AS is_image FROM classified_images
    UNION ALL
    SELECT classified_id, false FROM classified_price_history
), judged AS (
    SELECT children.*,
           CASE WHEN id IS NULL THEN 'missing'
                WHEN meta_last_seen_at < TIMESTAMPTZ '2024-06-10 00:00:00+00' - INTERVAL 168 HOUR THEN 'expired'
                ELSE 'kept' END AS parent
    FROM children
    LEFT JOIN classifieds ON id = classified_id
)
SELECT classified_id, parent,
       count(*) FILTER (is_image) AS images_before,
       count(*) FILTER (is_image AND parent = 'kept') AS images_after,
       count(*) FILTER (NOT is_image) AS price_points_before,
       count(*) FILTER (NOT is_image AND parent = 'kept') AS price_points_after
FROM judged
GROUP BY ALL
