-- Resolutions per New York day and status class.
WITH dated AS (
    SELECT *, if(date_form = 3, event_time,
                 timezone('America/New_York', timezone('UTC', event_time)))::DATE AS local_date
    FROM log_lines
    WHERE file_month BETWEEN DATE '2012-09-01' AND DATE '2015-05-01'
)
SELECT local_date, status_class, count(*) AS n, count(*) FILTER (local_date <> event_date) AS n_shifted
FROM dated
WHERE local_date BETWEEN DATE '2012-10-01' AND DATE '2015-04-30'
GROUP BY ALL
