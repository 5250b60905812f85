SELECT location_department AS department, count(*) AS classifieds
FROM classifieds
WHERE transaction_type = 'sale'
GROUP BY ALL
ORDER BY count(*) DESC, department
LIMIT 20
