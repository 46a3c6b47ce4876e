-- The lines of all ten monthly report folders.
SELECT 'status-month' AS folder, json_array(status_class, period, n)::TEXT AS line FROM status_by_month
UNION ALL SELECT 'fullDomain-month', json_array(full_domain, period, n)::TEXT FROM full_domain_by_month
UNION ALL SELECT 'domain-month', json_array(domain, period, n)::TEXT FROM domain_by_month
UNION ALL SELECT 'domainName-month', json_array(domain_name, period, n)::TEXT FROM domain_name_by_month
UNION ALL SELECT 'doi-month', json_array(doi, period, n)::TEXT FROM doi_by_month
UNION ALL SELECT 'doiDomain-month', json_array(doi, domain, period, n)::TEXT FROM doi_domain_by_month
UNION ALL
SELECT 'topDomains-month', json_array(period, [json_array(entry.domain, entry.n) FOR entry IN top_domains])::TEXT
FROM top_domains_by_month
UNION ALL
SELECT list_name, if(list_name = 'domainList', to_json(entry), json_array(entry, domain_name))::TEXT FROM domain_lists
