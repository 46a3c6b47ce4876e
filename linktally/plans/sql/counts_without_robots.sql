-- Monthly DOI counts with robot traffic apart.
WITH minutes AS (
    SELECT *, count(*) OVER (PARTITION BY client, date_trunc('minute', event_time)) AS per_minute FROM referrals
), judged AS (
    SELECT *, max(per_minute) OVER (PARTITION BY client, event_date) > 20 AS is_robot FROM minutes
)
SELECT doi, period_start, count(*) FILTER (NOT is_robot) AS n_human, count(*) FILTER (is_robot) AS n_robot
FROM judged
GROUP BY ALL
