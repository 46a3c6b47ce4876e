-- Resolutions per host over the whole range.
SELECT full_domain, count(*) AS n FROM referrals GROUP BY ALL
