-- The pairs of sites with largely the same DOIs, by brute force.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS n FROM (SELECT DISTINCT domain, doi FROM web_referrals)
)
SELECT a.domain AS domain_a, b.domain AS domain_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM members a JOIN members b ON a.doi = b.doi AND a.domain < b.domain
GROUP BY 1, 2, 3, 4
HAVING n_shared >= 3 AND similarity >= 0.5
