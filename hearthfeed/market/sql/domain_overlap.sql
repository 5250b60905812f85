WITH carried AS (
    SELECT property_id, source_domain, min(meta_first_seen_at) AS since,
           count(*) OVER (PARTITION BY source_domain) AS size
    FROM classifieds
    GROUP BY property_id, source_domain
)
SELECT a.source_domain AS domain_a, b.source_domain AS domain_b, count(*) AS shared,
       count(*) / (max(a.size) + max(b.size) - count(*)) AS jaccard,
       count(*) FILTER (a.since < b.since) AS a_first, count(*) FILTER (b.since < a.since) AS b_first
FROM carried AS a
JOIN carried AS b ON a.property_id = b.property_id AND a.source_domain < b.source_domain
GROUP BY ALL
