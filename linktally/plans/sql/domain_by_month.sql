-- Monthly resolutions per domain.
SELECT domain, period, period_start, count(*) AS n FROM referrals GROUP BY ALL
