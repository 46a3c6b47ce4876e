-- Each DOI's ten nearest others by the visits that they share, from all pairs.
WITH paused AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY client ORDER BY event_time, line_id)
                       > INTERVAL 1800 SECOND, true) AS opens,
           count(*) OVER (PARTITION BY client, date_trunc('minute', event_time)) AS per_minute
    FROM referrals
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client ORDER BY event_time, line_id) AS visit,
           max(per_minute) OVER (PARTITION BY client, event_date) > 20 AS is_robot
    FROM paused
), members AS (
    SELECT *, count(*) OVER (PARTITION BY doi) AS n_visits
    FROM (SELECT DISTINCT client, visit, doi FROM numbered WHERE NOT is_robot AND status_class <> '400')
), pairs AS (
    SELECT a.doi, b.doi AS related_doi, count(*) AS n_shared,
           count(*) / (any_value(a.n_visits + b.n_visits) - count(*)) AS similarity
    FROM members a JOIN members b ON a.client = b.client AND a.visit = b.visit AND a.doi <> b.doi
    GROUP BY a.doi, b.doi
)
SELECT doi, row_number() OVER (PARTITION BY doi ORDER BY similarity DESC, related_doi)::INT AS place,
       related_doi, n_shared, similarity
FROM pairs
WHERE n_shared >= 2
QUALIFY place <= 10
