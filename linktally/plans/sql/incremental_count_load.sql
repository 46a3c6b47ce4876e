-- The DOI-by-domain monthly counts of the listed files, with the years they arrived in.
SELECT doi, domain, period_start, count(*) AS n,
       min(year(arrived_at))::INT AS first_round, max(year(arrived_at))::INT AS last_round
FROM referrals JOIN log_files USING (file_name)
GROUP BY ALL
