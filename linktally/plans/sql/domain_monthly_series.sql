-- Each domain's gap-free monthly series.
WITH filled AS (
    SELECT domain, period_start, coalesce(n, 0) AS n
    FROM (SELECT domain, min(period_start) AS first_month FROM domain_by_month GROUP BY ALL)
    JOIN calendar_months ON period_start >= first_month
    LEFT JOIN domain_by_month USING (domain, period_start)
)
SELECT *, n - lag(n) OVER series AS n_change, lag(n, 12) OVER series AS n_year_before,
       (sum(n) OVER series)::BIGINT AS n_to_date
FROM filled
WINDOW series AS (PARTITION BY domain ORDER BY period_start)
