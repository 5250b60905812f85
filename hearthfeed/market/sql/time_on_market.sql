WITH lives AS (
    SELECT transaction_type, property_type, meta_removed_at IS NOT NULL AS is_removed,
           (epoch_us(coalesce(meta_removed_at, meta_last_seen_at)) - epoch_us(meta_first_seen_at))
               // 86400000000 AS lasted
    FROM classifieds
    WHERE coalesce(meta_removed_at, meta_last_seen_at) >= meta_first_seen_at
), steps AS (
    SELECT transaction_type, property_type, days,
           count(*) AS at_risk, count(*) FILTER (is_removed AND lasted = days) AS removed
    FROM (SELECT DISTINCT transaction_type, property_type, lasted::INT AS days FROM lives WHERE is_removed)
    JOIN lives USING (transaction_type, property_type)
    WHERE lasted >= days
    GROUP BY ALL
)
SELECT *, product(1 - removed / at_risk) OVER (PARTITION BY transaction_type, property_type ORDER BY days) AS survival
FROM steps
