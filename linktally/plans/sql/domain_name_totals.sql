-- Resolutions per domain name over the whole range.
SELECT domain_name, count(*) AS n FROM referrals GROUP BY ALL
