-- Resolutions per domain over the whole range.
SELECT domain, count(*) AS n FROM referrals GROUP BY ALL
