-- The state of the log files in each month that a valid request reads.
WITH needed AS (
    SELECT run_id,
           unnest(generate_series(first_month - INTERVAL 1 MONTH, last_month + INTERVAL 1 MONTH,
                                  INTERVAL 1 MONTH))::DATE AS file_month
    FROM check_run_options
), listed AS (
    SELECT file_name, file_month, count(line_id) AS n
    FROM log_files JOIN file_months USING (file_name) LEFT JOIN access_log USING (file_name)
    GROUP BY ALL
)
SELECT run_id, file_month, count(file_name) AS n_files, count(*) FILTER (n = 0) AS n_blank_files,
       coalesce(sum(n), 0)::BIGINT AS n_lines,
       CASE WHEN n_files = 0 THEN 'missing' WHEN n_lines = 0 THEN 'blank' ELSE 'ok' END AS coverage
FROM needed LEFT JOIN listed USING (file_month)
GROUP BY run_id, file_month
