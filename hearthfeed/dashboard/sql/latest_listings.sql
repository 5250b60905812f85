SELECT property_type, transaction_type, transaction_price_current AS price, location_department AS department,
       location_postcode AS postcode, location_city_name AS city_name, source_domain
FROM classifieds
ORDER BY last_received_at DESC, id DESC
LIMIT 50
