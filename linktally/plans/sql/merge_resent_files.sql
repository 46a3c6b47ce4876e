-- Monthly domain counts before and after the later delivery.
SELECT domain, period_start, count(*) FILTER (NOT is_resent) AS n_before,
       count(*) FILTER (is_resent OR file_name NOT IN (SELECT file_name FROM resent_log)) AS n_after,
       CASE WHEN n_before = 0 THEN 'insert' WHEN n_after = 0 THEN 'delete'
            WHEN n_before = n_after THEN 'keep' ELSE 'update' END AS action
FROM delivered_referrals
GROUP BY domain, period_start
