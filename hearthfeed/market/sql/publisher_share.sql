WITH markets AS (
    SELECT location_department, count(DISTINCT property_id) AS size FROM classifieds GROUP BY ALL
), firms AS (
    SELECT location_department, publisher_siren AS siren, count(DISTINCT property_id) AS properties
    FROM classifieds
    WHERE publisher_is_professional AND publisher_siren <> ''
    GROUP BY ALL
)
SELECT location_department AS department,
       row_number() OVER (PARTITION BY location_department ORDER BY properties DESC, siren)::INT AS rank,
       siren, properties, properties / size AS share
FROM firms
JOIN markets USING (location_department)
QUALIFY rank <= 3
