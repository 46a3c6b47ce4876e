-- Names, domains and hosts per year, with their shares.
WITH nodes AS (
    SELECT year(event_date)::INT AS event_year, depth, domain_name, if(depth > 1, domain, '') AS domain,
           if(depth > 2, full_domain, '') AS full_domain, count(*) AS n
    FROM (SELECT *, unnest([1, 2, 3]) AS depth FROM web_referrals)
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY event_year, depth,
                                        if(depth > 1, domain_name, ''), if(depth > 2, domain, '')) AS share
FROM nodes
