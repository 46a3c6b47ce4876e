-- Counted identical records.
SELECT event_date, doi, subdomain, domain_name, etld, status, count(*) AS n FROM referrals GROUP BY ALL
