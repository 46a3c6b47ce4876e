-- The host endings that match no suffix.
SELECT domain_name AS ending, count(*) AS n, count(DISTINCT full_domain) AS n_hosts, min(event_date) AS first_seen,
       max(event_date) AS last_seen, first(full_domain ORDER BY host_n DESC, full_domain) AS top_host
FROM (SELECT *, count(*) OVER (PARTITION BY full_domain) AS host_n FROM web_referrals WHERE etld = '')
GROUP BY domain_name
