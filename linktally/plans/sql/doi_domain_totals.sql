-- Resolutions per DOI and domain over the whole range.
SELECT doi, domain, count(*) AS n FROM referrals GROUP BY ALL
