SELECT window_start, ifnull(event_type, '(none)') AS event_type, count(*) AS events, count(error) AS invalid,
       count(*) FILTER (starts_with(error, 'invalid_json:')) AS bad_json, count(error) / count(*) AS error_rate
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, received_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM webhook_events
)
GROUP BY ALL
