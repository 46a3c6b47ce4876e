-- The three look-up lists.
SELECT 'domainList' AS list_name, domain_name AS entry, domain_name FROM referrals
UNION SELECT 'domainNameList', domain, domain_name FROM referrals
UNION SELECT 'fullDomainList', full_domain, domain_name FROM referrals
