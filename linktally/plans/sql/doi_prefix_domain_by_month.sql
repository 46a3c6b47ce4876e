-- Monthly counts per publisher prefix and domain.
SELECT if(regexp_matches(doi, '^10\.[0-9.]+/'), split_part(doi, '/', 1), 'invalid') AS prefix, domain, period_start,
       count(*) AS n, count(DISTINCT doi) AS n_dois
FROM referrals
GROUP BY ALL
