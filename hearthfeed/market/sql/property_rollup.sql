SELECT property_id, count(*) AS classifieds, count(DISTINCT source_domain) AS domains,
       min(transaction_price_current) AS min_price, max(transaction_price_current) AS max_price,
       first(id ORDER BY transaction_price_current, id) AS cheapest_listing_id,
       min(meta_first_seen_at) AS first_seen_at, max(last_received_at) AS last_received_at,
       first(property_type ORDER BY age) AS property_type,
       first(transaction_type ORDER BY age) AS transaction_type,
       first(location_department ORDER BY age) AS department,
       first(property_area ORDER BY age) FILTER (property_area IS NOT NULL) AS area,
       first(energy_dpe_label ORDER BY age) FILTER (energy_dpe_label IS NOT NULL) AS dpe_label
FROM (SELECT *, row_number() OVER (ORDER BY last_received_at DESC, id DESC) AS age FROM classifieds)
GROUP BY property_id
