WITH choices AS (
    SELECT transaction_filter,
           unnest(['(all)', 'apartment', 'building', 'house', 'land', 'office', 'other', 'parking', 'premises',
                   'program', 'shop']) AS property_filter
    FROM (VALUES ('rent'), ('sale')) AS transactions(transaction_filter)
), matching AS (
    SELECT *
    FROM choices
    JOIN classifieds ON transaction_type = transaction_filter AND property_filter IN ('(all)', property_type)
), measures AS (
    SELECT 'listings_by_department' AS card, transaction_filter, property_filter,
           location_department AS label, count(*)::DOUBLE AS value
    FROM matching
    GROUP BY ALL
    UNION ALL
    SELECT 'avg_price_by_department', transaction_filter, property_filter,
           location_department, avg(transaction_price_current)
    FROM matching
    GROUP BY ALL
    UNION ALL
    SELECT 'duplicated_properties_by_domain', transaction_filter, property_filter,
           source_domain, count(DISTINCT property_id)
    FROM (
        SELECT *
        FROM matching
        QUALIFY count(DISTINCT source_domain) OVER (PARTITION BY transaction_filter, property_filter, property_id) > 1
    )
    GROUP BY ALL
)
SELECT card, transaction_filter, property_filter,
       row_number() OVER (PARTITION BY card, transaction_filter, property_filter
                          ORDER BY value DESC, label)::INT AS rank,
       label, value
FROM measures
QUALIFY rank <= if(card = 'duplicated_properties_by_domain', 5, 20)
UNION ALL
SELECT 'duplicated_properties_by_domain', transaction_filter, property_filter, 0, '(total)', count(DISTINCT property_id)
FROM choices
LEFT JOIN matching USING (transaction_filter, property_filter)
GROUP BY transaction_filter, property_filter
