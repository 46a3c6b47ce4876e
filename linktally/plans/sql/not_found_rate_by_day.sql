-- The daily share of requests for DOIs that do not exist.
WITH days AS (
    SELECT event_date, count(line_id) AS n, count(*) FILTER (status_class = '400') AS n_not_found
    FROM (SELECT unnest(generate_series(DATE '2012-10-01', DATE '2015-04-30', INTERVAL 1 DAY))::DATE AS event_date)
    LEFT JOIN referrals USING (event_date)
    GROUP BY event_date
)
SELECT *, n_not_found / nullif(n, 0) AS rate, sum(n_not_found) OVER recent / nullif(sum(n) OVER recent, 0) AS rate_week
FROM days
WINDOW recent AS (ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING)
