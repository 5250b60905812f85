SELECT size::VARCHAR AS listings_per_property, count(*) AS properties
FROM (SELECT count(*) AS size FROM classifieds GROUP BY property_id)
GROUP BY size
ORDER BY size
