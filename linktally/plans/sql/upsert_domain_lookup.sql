-- The host look-up after merging 2015's referrals into the earlier ones.
SELECT full_domain, domain, domain_name, min(event_date) AS first_seen, max(event_date) AS last_seen, count(*) AS n,
       CASE WHEN first_seen >= DATE '2015-01-01' THEN 'insert'
            WHEN last_seen < DATE '2015-01-01' THEN 'keep' ELSE 'update' END AS action
FROM referrals
GROUP BY full_domain, domain, domain_name
