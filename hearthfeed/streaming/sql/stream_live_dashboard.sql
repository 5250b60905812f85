SELECT listing.transaction.type AS transaction_type, listing.location.department AS department,
       listing.status.current AS status, count(*) AS classifieds, avg(listing.transaction.price.current) AS avg_price
FROM (
    SELECT listing
    FROM listing_snapshots
    QUALIFY row_number() OVER (PARTITION BY lower(listing_id) ORDER BY received_at DESC, snapshot_id DESC) = 1
)
GROUP BY ALL
