-- Monthly resolutions per host.
SELECT full_domain, period, period_start, count(*) AS n FROM referrals GROUP BY ALL
