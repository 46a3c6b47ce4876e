-- Every request with its first problem or its settled options.
WITH typed AS (
    SELECT *, string_split(coalesce(tasks, ''), ',') AS named,
        ['domainList', 'status', 'fullDomain', 'domain', 'domainName', 'doi', 'doiDomain', 'topDomains'] AS known,
        CASE WHEN regexp_full_match(start_month, '(?s)\d{4}-\d\d?(-.*)?')
             THEN try(make_date(start_month[:4]::INT, split_part(start_month, '-', 2)::INT, 1)) END AS first_day,
        CASE WHEN regexp_full_match(end_month, '(?s)\d{4}-\d\d?(-.*)?')
             THEN try(make_date(end_month[:4]::INT, split_part(end_month, '-', 2)::INT, 1)) END AS last_start
    FROM run_options
)
SELECT run_id,
       CASE WHEN input_dir IS NULL OR input_dir = '' THEN 'input_dir'
            WHEN output_dir IS NULL OR output_dir = '' THEN 'output_dir'
            WHEN first_day IS NULL THEN 'start_month'
            WHEN last_start IS NULL THEN 'end_month'
            WHEN first_day > last_start THEN 'range'
            WHEN typed.period_unit NOT IN ('year', 'month', 'day') THEN 'period_unit' END AS problem,
       if(problem IS NULL, first_day, NULL) AS first_month,
       if(problem IS NULL, last_start, NULL) AS last_month,
       if(problem IS NULL, coalesce(typed.period_unit, 'month'), NULL) AS period_unit,
       if(problem IS NULL, [task FOR task IN known IF list_contains(named, task)], NULL) AS run_tasks,
       if(problem IS NULL,
          list_sort(list_distinct([task FOR task IN named IF task <> '' AND NOT list_contains(known, task)])),
          NULL) AS ignored_tasks
FROM typed
