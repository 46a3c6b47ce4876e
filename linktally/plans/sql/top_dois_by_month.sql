-- Each month's hundred most resolved DOIs.
SELECT period_start, (row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, doi))::INT AS place, doi,
       count(*) AS n, count(DISTINCT client) AS n_clients,
       count(*) / sum(count(*)) OVER (PARTITION BY period_start) AS share
FROM referrals
GROUP BY period_start, doi
QUALIFY place <= 100
