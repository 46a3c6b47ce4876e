-- One record per DOI.
WITH reach AS (
    SELECT doi, count(*) AS n_domains, list({'domain': domain, 'n': n} ORDER BY n DESC, domain)[:3] AS top_domains
    FROM (SELECT doi, domain, count(*) AS n FROM web_referrals GROUP BY ALL)
    GROUP BY doi
)
SELECT doi, count(*) AS n, min(event_date) AS first_seen, max(event_date) AS last_seen,
       count(*) FILTER (kind = 'web') AS n_web,
       coalesce(n_domains, 0) AS n_domains, coalesce(top_domains, []) AS top_domains
FROM referrals LEFT JOIN reach USING (doi)
GROUP BY ALL
