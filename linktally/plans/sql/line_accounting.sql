-- What becomes of the lines of each file.
WITH fates AS (
    SELECT file_name, CASE
        WHEN file_month IS NULL OR file_month NOT BETWEEN DATE '2012-09-01' AND DATE '2015-05-01' THEN 1
        WHEN NOT is_sound THEN 2
        WHEN event_date IS NULL THEN 3
        WHEN event_date NOT BETWEEN DATE '2012-10-01' AND DATE '2015-04-30' THEN 4
        ELSE 5 END AS fate
    FROM log_lines
)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (fate = 1) AS n_unselected, count(*) FILTER (fate = 2) AS n_no_match,
       count(*) FILTER (fate = 3) AS n_bad_date, count(*) FILTER (fate = 4) AS n_out_of_range,
       count(*) FILTER (fate = 5) AS n_resolutions
FROM fates
GROUP BY file_name
