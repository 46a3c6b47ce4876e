-- Lines per file month and event month.
SELECT file_month, period_start AS event_month, date_diff('month', period_start, file_month)::INT AS months_late,
       count(*) AS n, months_late NOT BETWEEN -1 AND 1 AS missed
FROM log_lines
WHERE file_month IS NOT NULL AND event_time IS NOT NULL
GROUP BY file_month, period_start
