-- Each kind of referrer per month.
WITH grid AS (
    SELECT period_start, total, unnest(['web', 'no-reffer', 'local-file', 'malformed', 'ip-address']) AS kind
    FROM (SELECT period_start, count(*) AS total FROM referrals GROUP BY ALL)
)
SELECT period_start, kind, count(line_id) AS n, count(line_id) / total AS share
FROM grid LEFT JOIN referrals USING (period_start, kind)
GROUP BY period_start, kind, total
