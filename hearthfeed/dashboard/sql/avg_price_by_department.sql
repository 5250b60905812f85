SELECT location_department AS department, avg(transaction_price_current) AS avg_price
FROM classifieds
WHERE transaction_type = 'sale'
GROUP BY ALL
ORDER BY avg_price DESC, department
LIMIT 20
