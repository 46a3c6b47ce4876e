-- Which single-month strict runs fail.
SELECT runs.period_start AS run_month, count(line_id) AS n_bad_dates, min(line_id) AS first_bad_line_id,
       arg_min(date_text, line_id) AS first_bad_date_text, count(line_id) = 0 AS passes
FROM calendar_months runs
LEFT JOIN (SELECT * FROM log_lines WHERE is_sound AND event_time IS NULL)
       ON abs(date_diff('month', runs.period_start, file_month)) <= 1
GROUP BY runs.period_start
