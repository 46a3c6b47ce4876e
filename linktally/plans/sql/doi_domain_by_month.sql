-- Monthly resolutions per DOI and domain.
SELECT doi, domain, period, period_start, count(*) AS n FROM referrals GROUP BY ALL
