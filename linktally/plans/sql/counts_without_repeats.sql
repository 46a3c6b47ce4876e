-- Monthly domain counts with and without repeated lines.
SELECT domain, period_start, count(*) AS n, count(DISTINCT raw_line) AS n_requests, n - n_requests AS n_repeats
FROM referrals
GROUP BY domain, period_start
