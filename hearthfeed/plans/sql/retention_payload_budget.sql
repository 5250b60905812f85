WITH sized AS (
    SELECT id, received_at, body_sha256, strlen(payload) AS bytes_before,
           payload IS NOT NULL
           AND sum(strlen(payload)) OVER (ORDER BY received_at DESC, id DESC)
               > greatest(1, sum(strlen(payload)) OVER () // 2) AS cleared
    FROM webhook_events
)
SELECT id, received_at, body_sha256, bytes_before, if(cleared, NULL, bytes_before) AS bytes_after, cleared
FROM sized
