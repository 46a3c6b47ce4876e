-- The typed table of resolutions.
SELECT line_id, event_time, event_date, client, doi, status, kind, subdomain, domain_name, etld, domain, full_domain
FROM referrals
