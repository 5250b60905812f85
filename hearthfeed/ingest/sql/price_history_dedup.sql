WITH entries AS (
    SELECT snapshot_id, lower(listing_id) AS classified_id,
           unnest(listing.transaction.price.history) AS entry,
           generate_subscripts(listing.transaction.price.history, 1)::INT - 1 AS entry_index
    FROM (SELECT DISTINCT ON (snapshot_id) * FROM listing_snapshots)
)
SELECT snapshot_id, classified_id, date_trunc('millisecond', entry.timestamp) AS timestamp,
       min(entry_index) AS entry_index, arg_min(entry.value, entry_index) AS value
FROM entries
WHERE entry.timestamp IS NOT NULL AND entry.value IS NOT NULL
GROUP BY ALL
