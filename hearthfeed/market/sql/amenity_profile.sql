SELECT transaction_type, property_type, amenity,
       count(*) FILTER (present) AS with_count,
       count(*) FILTER (NOT present) AS without_count,
       count(*) FILTER (present IS NULL) AS unknown_count,
       avg(transaction_price_current) FILTER (present) AS avg_price_with,
       avg(transaction_price_current) FILTER (NOT present) AS avg_price_without
FROM classifieds UNPIVOT INCLUDE NULLS (present FOR amenity IN (COLUMNS('^property_(is_.*|.*_exists|.*_is_needed)$')))
GROUP BY ALL
