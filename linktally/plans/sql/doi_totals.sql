-- Resolutions per DOI over the whole range.
SELECT doi, count(*) AS n FROM referrals GROUP BY ALL
