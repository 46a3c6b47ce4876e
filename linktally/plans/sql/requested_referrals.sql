-- The referrals of each valid request, with its period and tasks.
SELECT run_id, period_unit, run_tasks, event_date, status_class, doi, full_domain, domain, domain_name
FROM log_lines JOIN sites USING (referrer)
JOIN check_run_options
  ON period_start BETWEEN first_month AND last_month
 AND file_month BETWEEN first_month - INTERVAL 1 MONTH AND last_month + INTERVAL 1 MONTH
