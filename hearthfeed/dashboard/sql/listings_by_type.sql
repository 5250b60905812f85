SELECT property_type, transaction_type, count(*) AS classifieds
FROM classifieds
GROUP BY ALL
ORDER BY ALL
