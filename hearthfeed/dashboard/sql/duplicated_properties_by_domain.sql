WITH offered AS (
    SELECT property_id, list(DISTINCT source_domain) AS domains
    FROM classifieds
    WHERE transaction_type = 'sale'
    GROUP BY ALL
)
SELECT '(total)' AS source_domain, count(*) AS properties FROM offered
UNION ALL (
    SELECT domain, count(*)
    FROM (SELECT unnest(domains) AS domain FROM offered WHERE len(domains) > 1)
    GROUP BY ALL
    ORDER BY count(*) DESC, domain
    LIMIT 5
)
