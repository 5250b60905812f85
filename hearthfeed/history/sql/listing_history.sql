WITH states AS (
    SELECT DISTINCT lower(listing_id) AS listing_id, received_at, snapshot_id, listing.status.current AS status,
           listing.transaction.price.current AS price, lower(listing.propertyId) AS property_id
    FROM listing_snapshots
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY listing_id ORDER BY received_at, snapshot_id) AS overall,
           row_number() OVER (PARTITION BY listing_id, status, price, property_id
                              ORDER BY received_at, snapshot_id) AS alike
    FROM states
), runs AS (
    SELECT listing_id, status, price, property_id,
           min(overall) AS start, min(received_at) AS valid_from, count(*) AS snapshots
    FROM numbered
    GROUP BY listing_id, status, price, property_id, overall - alike
)
SELECT listing_id, row_number() OVER in_order AS version_no, valid_from, lead(valid_from) OVER in_order AS valid_to,
       status, price, property_id, snapshots
FROM runs
WINDOW in_order AS (PARTITION BY listing_id ORDER BY start)
