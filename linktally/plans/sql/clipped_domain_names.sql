-- The referrals whose domain changes when a host without a known suffix loses its last character.
WITH clipped AS (
    SELECT domain AS new_domain,
           if(regexp_full_match(left(host, -1), '\.+'), 'malformed', string_split(rtrim(left(host, -1), '.'), '.')[-1])
               || '.' AS old_domain
    FROM web_referrals
    WHERE etld = ''
)
SELECT old_domain, new_domain, count(*) AS n FROM clipped WHERE old_domain <> new_domain GROUP BY ALL
