SELECT status_current AS status, count(*) AS classifieds
FROM classifieds
GROUP BY ALL
ORDER BY count(*) DESC, status
