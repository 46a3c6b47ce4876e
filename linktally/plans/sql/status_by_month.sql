-- Monthly resolutions per status class.
SELECT status_class, period, period_start, count(*) AS n FROM referrals GROUP BY ALL
