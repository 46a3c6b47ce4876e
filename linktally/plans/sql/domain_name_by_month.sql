-- Monthly resolutions per domain name.
SELECT domain_name, period, period_start, count(*) AS n FROM referrals GROUP BY ALL
