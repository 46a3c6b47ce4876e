-- Each month's hundred leading domains above a hundred referrals.
SELECT period, period_start,
       coalesce((list({'domain': domain, 'n': n} ORDER BY n DESC, domain) FILTER (n > 100))[:100], []) AS top_domains
FROM domain_by_month
GROUP BY period, period_start
