-- The lines that the valid requests write.
WITH keyed AS (
    SELECT run_id, task, task || '-' || period_unit AS folder, full_domain, domain, domain_name,
        concat_ws('-', year(event_date), if(period_unit <> 'year', month(event_date), NULL),
                  if(period_unit = 'day', day(event_date), NULL)) AS period,
        CASE task WHEN 'status' THEN [status_class] WHEN 'fullDomain' THEN [full_domain]
                  WHEN 'domainName' THEN [domain_name]
                  WHEN 'doi' THEN [doi] WHEN 'doiDomain' THEN [doi, domain] ELSE [domain] END AS items
    FROM (SELECT *, unnest(run_tasks) AS task FROM requested_referrals)
), counted AS (
    SELECT run_id, task, folder, items, period, count(*) AS n FROM keyed WHERE task <> 'domainList' GROUP BY ALL
)
SELECT run_id, folder,
       if(len(items) = 1, json_array(items[1], period, n), json_array(items[1], items[2], period, n))::TEXT AS line
FROM counted WHERE task <> 'topDomains'
UNION
SELECT run_id, folder,
       json_array(period, coalesce(
           (list(json_array(items[1], n) ORDER BY n DESC, items[1]) FILTER (n > 100))[:100], []))::TEXT
FROM counted WHERE task = 'topDomains' GROUP BY run_id, folder, period
UNION SELECT run_id, 'domainList', to_json(domain_name)::TEXT FROM keyed WHERE task = 'domainList'
UNION SELECT run_id, 'domainNameList', json_array(domain, domain_name)::TEXT FROM keyed WHERE task = 'domainList'
UNION SELECT run_id, 'fullDomainList', json_array(full_domain, domain_name)::TEXT FROM keyed WHERE task = 'domainList'
