WITH marked AS (
    SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER in_order) > 600000000 AS opens
    FROM webhook_events
    WHERE request_ip IS NOT NULL
    WINDOW in_order AS (PARTITION BY request_ip ORDER BY received_at, id)
)
SELECT request_ip, min(received_at) AS first_at, max(received_at) AS last_at,
       count(*) AS events, count(error) AS invalid
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY request_ip ORDER BY received_at, id) AS session FROM marked)
GROUP BY request_ip, session
