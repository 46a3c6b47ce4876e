-- Monthly resolutions per DOI.
SELECT doi, period, period_start, count(*) AS n FROM referrals GROUP BY ALL
