WITH offers AS (
    SELECT id, transaction_price_current / property_area::DOUBLE AS unit_price,
           median(unit_price) OVER market AS median_unit_price, count(*) OVER market AS peers
    FROM classifieds
    WHERE transaction_price_current > 0 AND property_area > 0 AND isfinite(property_area)
    WINDOW market AS (PARTITION BY transaction_type, property_type, location_department)
)
SELECT id, if(unit_price > median_unit_price, 'high', 'low') AS side, unit_price, median_unit_price, peers
FROM offers
WHERE unit_price > 4 * median_unit_price OR unit_price < median_unit_price / 4
