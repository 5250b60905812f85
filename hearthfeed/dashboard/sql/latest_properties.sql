SELECT property_type, transaction_type,
       count(*) OVER property AS classifieds,
       min(transaction_price_current) OVER property AS price,
       location_department AS department, location_postcode AS postcode, location_city_name AS city_name
FROM classifieds
WINDOW property AS (PARTITION BY property_id)
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY last_received_at DESC, id DESC) = 1
ORDER BY last_received_at DESC, property_id
LIMIT 50
