SELECT if(error IS NULL, 'valid', 'invalid') AS validity, count(*) AS events
FROM webhook_events
GROUP BY ALL
ORDER BY ALL
