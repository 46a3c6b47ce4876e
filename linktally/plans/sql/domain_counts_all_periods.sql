-- Domain counts for every period unit.
WITH periods AS (
    SELECT domain, doi, unnest(['day', 'month', 'year', 'all']) AS period_unit,
           unnest([strftime(event_date, '%Y-%-m-%-d'), period, strftime(event_date, '%Y'), 'all']) AS period
    FROM referrals
)
SELECT domain, period_unit, period, count(*) AS n, count(DISTINCT doi) AS n_dois FROM periods GROUP BY ALL
