-- The days on which a DOI drew ten times its recent mean.
WITH busy AS (
    SELECT doi, event_date, sum(k)::BIGINT AS n, first(domain ORDER BY k DESC, domain) AS top_domain, max(k) AS n_top
    FROM (SELECT doi, event_date, domain, count(*) AS k FROM referrals GROUP BY ALL)
    WHERE event_date >= DATE '2012-10-29'
    GROUP BY ALL
    HAVING n >= 20
)
SELECT busy.doi, busy.event_date, n, count(line_id) AS n_before, top_domain, n_top
FROM busy
LEFT JOIN referrals past ON past.doi = busy.doi AND past.event_date BETWEEN busy.event_date - 28 AND busy.event_date - 1
GROUP BY busy.doi, busy.event_date, n, top_domain, n_top
HAVING 28 * n >= 10 * n_before
