-- Every file name in use, with the month that a log name gives.
SELECT file_name,
       CASE WHEN regexp_matches(file_name, '(?s)^access.log.[0-9]{4}(0[1-9]|1[0-2])')
            THEN make_date(file_name[12:15]::INT, file_name[16:17]::INT, 1) END AS file_month
FROM (SELECT file_name FROM access_log UNION SELECT file_name FROM resent_log UNION SELECT file_name FROM log_files)
