SELECT snapshot_id, lower(listing_id) AS listing_id, listing.meta.lastModifiedAt AS last_modified_at,
       max(listing.meta.lastModifiedAt)
           OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS freshest_before,
       lead(snapshot_id) OVER in_order IS NULL AS is_current
FROM (SELECT DISTINCT ON (snapshot_id) * FROM listing_snapshots)
WINDOW in_order AS (PARTITION BY lower(listing_id) ORDER BY received_at, snapshot_id)
QUALIFY last_modified_at < freshest_before
