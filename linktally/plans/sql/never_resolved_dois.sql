-- The DOIs that were never found.
WITH missing AS (
    SELECT doi, count(*) AS n, count(DISTINCT client) AS n_clients,
           min(event_date) AS first_seen, max(event_date) AS last_seen
    FROM referrals
    GROUP BY doi
    HAVING bool_and(status_class = '400')
)
SELECT * FROM missing
LEFT JOIN (SELECT DISTINCT doi AS likely_doi FROM referrals WHERE status_class = '200')
       ON likely_doi = regexp_replace(doi, '[.,;) ]+$', '')
