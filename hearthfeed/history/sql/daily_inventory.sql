WITH days AS (
    SELECT DISTINCT timezone('UTC', received_at)::DATE AS day FROM listing_snapshots
), standing AS (
    SELECT day, listing
    FROM days
    JOIN listing_snapshots ON timezone('UTC', received_at)::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, lower(listing_id) ORDER BY received_at DESC, snapshot_id DESC) = 1
)
SELECT day, listing.transaction.type AS transaction_type, listing.location.department AS department,
       count(*) AS listings, avg(listing.transaction.price.current) AS avg_price
FROM standing
WHERE listing.status.current = 'available' AND timezone('UTC', listing.meta.lastSeenAt) >= day + 1 - 7
GROUP BY ALL
