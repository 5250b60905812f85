WITH months AS (
    SELECT start::DATE AS month, timezone('UTC', start) AS midnight
    FROM generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) AS starts(start)
), offers AS (
    SELECT month, transaction_type, location_department AS department, value
    FROM months
    JOIN classifieds ON meta_first_seen_at <= midnight AND midnight < coalesce(meta_removed_at, meta_last_seen_at)
    JOIN classified_price_history ON classified_id = id AND timestamp <= midnight
    QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY timestamp DESC) = 1
)
SELECT month, transaction_type, department, count(*) AS listings, median(value::DOUBLE) AS median_price
FROM offers
GROUP BY ALL
