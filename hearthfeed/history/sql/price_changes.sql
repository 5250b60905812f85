WITH starts AS (
    SELECT *, lag(value) OVER (PARTITION BY classified_id ORDER BY timestamp) AS old_price
    FROM classified_price_history
    QUALIFY value IS DISTINCT FROM old_price
)
SELECT classified_id, timestamp AS changed_at, old_price, value AS new_price, value::BIGINT - old_price AS change,
       if(old_price > 0, change / old_price, NULL) AS change_ratio,
       lag(timestamp) OVER (PARTITION BY classified_id ORDER BY timestamp) AS old_price_since
FROM starts
QUALIFY old_price IS NOT NULL
