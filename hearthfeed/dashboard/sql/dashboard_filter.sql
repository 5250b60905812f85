SELECT id, property_id, property_type, location_department, source_domain, transaction_price_current
FROM classifieds
WHERE transaction_type = 'sale'
