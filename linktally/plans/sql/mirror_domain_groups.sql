-- The groups that chains of similar sites form.
WITH RECURSIVE ties AS (
    SELECT domain_a AS domain, domain_b AS other FROM similar_domains
    UNION SELECT domain_b, domain_a FROM similar_domains
), reached AS (
    SELECT domain, other FROM ties
    UNION
    SELECT reached.domain, ties.other FROM reached JOIN ties ON ties.domain = reached.other
)
SELECT domain, group_domain, count(*) OVER same_group AS group_size, n, (sum(n) OVER same_group)::BIGINT AS group_n
FROM (SELECT domain, min(other) AS group_domain FROM reached GROUP BY domain) JOIN domain_totals USING (domain)
WINDOW same_group AS (PARTITION BY group_domain)
