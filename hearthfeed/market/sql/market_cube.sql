SELECT transaction_type, property_type, location_department AS department,
       count(*) AS classifieds, count(DISTINCT property_id) AS properties,
       avg(transaction_price_current) AS avg_price, median(transaction_price_current::DOUBLE) AS median_price
FROM classifieds
GROUP BY transaction_type, CUBE (property_type, location_department)
