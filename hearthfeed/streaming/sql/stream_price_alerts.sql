WITH priced AS (
    SELECT DISTINCT snapshot_id, lower(listing_id) AS listing_id, received_at,
           listing.transaction.price.current AS new_price
    FROM listing_snapshots
    WHERE new_price IS NOT NULL
)
SELECT snapshot_id, listing_id, received_at,
       coalesce(lag(new_price) OVER in_order, transaction_price_current) AS old_price, new_price
FROM priced
LEFT JOIN classifieds ON id = listing_id
WINDOW in_order AS (PARTITION BY listing_id ORDER BY received_at, snapshot_id)
QUALIFY new_price < old_price
