-- The sites with links to DOIs that do not exist.
WITH bad AS (
    SELECT domain, doi, count(*) AS failures FROM web_referrals WHERE status_class = '400' GROUP BY ALL
)
SELECT domain, n, sum(failures)::BIGINT AS n_not_found, sum(failures) / n AS rate, count(*) AS n_bad_dois,
       first(doi ORDER BY failures DESC, doi) AS worst_doi
FROM bad JOIN (SELECT domain, count(*) AS n FROM web_referrals GROUP BY ALL) USING (domain)
GROUP BY domain, n
