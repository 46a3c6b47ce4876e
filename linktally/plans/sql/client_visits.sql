-- Each client's visits.
WITH paused AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY client ORDER BY event_time, line_id)
                       > INTERVAL 1800 SECOND, true) AS opens
    FROM referrals
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client ORDER BY event_time, line_id) AS visit FROM paused
)
SELECT client, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS n, count(DISTINCT doi) AS n_dois,
       first(domain ORDER BY event_time, line_id) AS entry_domain
FROM numbered
GROUP BY client, visit
