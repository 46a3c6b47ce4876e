-- Every referring host with its site columns.
SELECT DISTINCT host, kind, subdomain, domain_name, etld, domain, full_domain
FROM log_lines JOIN sites USING (referrer)
WHERE is_sound AND host IS NOT NULL
