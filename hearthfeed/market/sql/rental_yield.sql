WITH offers AS (
    SELECT location_city_insee_code AS insee_code, property_type, transaction_type,
           transaction_price_current / property_area::DOUBLE AS unit_price
    FROM classifieds
    WHERE transaction_price_current > 0 AND property_area > 0 AND isfinite(property_area)
    QUALIFY row_number() OVER (PARTITION BY property_id, transaction_type ORDER BY last_received_at DESC, id DESC) = 1
)
SELECT insee_code, property_type,
       count(*) FILTER (transaction_type = 'rent') AS rent_properties,
       count(*) FILTER (transaction_type = 'sale') AS sale_properties,
       median(unit_price) FILTER (transaction_type = 'rent') AS rent_per_m2,
       median(unit_price) FILTER (transaction_type = 'sale') AS sale_per_m2,
       12 * rent_per_m2 / sale_per_m2 AS gross_yield
FROM offers
GROUP BY insee_code, property_type
HAVING rent_properties > 0 AND sale_properties > 0
