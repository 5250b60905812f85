WITH sources AS (
    SELECT lower(listing_id) AS classified_id, listing.transaction.price.history AS history,
           row_number() OVER (PARTITION BY lower(listing_id) ORDER BY received_at, snapshot_id) AS source
    FROM (SELECT DISTINCT ON (snapshot_id) * FROM listing_snapshots)
), points AS (
    SELECT classified_id, source, place, entry.timestamp AS exact, entry.value
    FROM (SELECT *, unnest(history) AS entry, generate_subscripts(history, 1) AS place FROM sources)
    WHERE entry.timestamp IS NOT NULL AND entry.value IS NOT NULL
    UNION ALL
    SELECT classified_id, 0, epoch_us(timestamp), timestamp, value FROM classified_price_history
)
SELECT classified_id, date_trunc('millisecond', exact) AS timestamp,
       first(value ORDER BY source DESC, place) AS value, max(source) < coalesce(max(newest), 0) AS dropped
FROM points
LEFT JOIN (SELECT classified_id, max(source) AS newest FROM sources GROUP BY ALL) USING (classified_id)
GROUP BY ALL
