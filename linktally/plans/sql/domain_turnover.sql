-- New, kept, returning and lost sites per month.
WITH states AS (
    SELECT period_start, list_contains(active, period_start) AS is_active, list_min(active) = period_start AS is_new,
           list_contains(active, (period_start - INTERVAL 1 MONTH)::DATE) AS was_active
    FROM calendar_months
    LEFT JOIN (SELECT list(DISTINCT period_start) AS active FROM web_referrals GROUP BY domain)
        ON list_min(active) <= period_start
)
SELECT period_start, count(*) FILTER (is_active) AS n_active, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (is_active AND was_active) AS n_kept,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS n_back,
       count(*) FILTER (was_active AND NOT is_active) AS n_lost
FROM states
GROUP BY period_start
