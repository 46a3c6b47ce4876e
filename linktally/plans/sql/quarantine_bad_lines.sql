-- The unreadable lines of the selected files.
SELECT line_id, file_name, if(is_sound, 'bad_date', 'no_match') AS reason, raw_line
FROM log_lines
WHERE file_month BETWEEN DATE '2012-09-01' AND DATE '2015-05-01' AND event_time IS NULL
