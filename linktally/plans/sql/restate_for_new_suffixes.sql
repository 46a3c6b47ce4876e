-- The referrals that move under the next suffix list.
SELECT period_start, referrals.domain AS old_domain, newer.domain AS new_domain, count(*) AS n
FROM referrals JOIN edition_sites newer ON newer.referrer = referrals.referrer AND is_next
WHERE referrals.domain <> newer.domain
GROUP BY ALL
