-- Every referrer with its site columns under each edition of the suffix list.
WITH hosts AS (
    SELECT host, string_split(rtrim(host, '.'), '.') AS parts, unnest([false, true]) AS is_next
    FROM (SELECT DISTINCT host FROM referrer_classes)
), longest AS (
    SELECT host, parts, tails.is_next, coalesce(arg_max(suffix, n_labels), '') AS ending
    FROM (SELECT *, unnest(generate_series(1, coalesce(len(parts), 1))) AS k FROM hosts) tails
    LEFT JOIN edition_suffixes known ON known.is_next = tails.is_next AND suffix = array_to_string(parts[-k:], '.')
    GROUP BY ALL
), rests AS (
    SELECT *, if(ending = '', host, left(host, greatest(length(host) - length(ending) - 1, 0))) AS rest FROM longest
), kinds AS (
    SELECT referrer, rests.host, is_next, ending, string_split(rtrim(rest, '.'), '.') AS rest_parts,
           CASE WHEN rests.host IS NULL THEN ref_class
                WHEN rests.host = '' OR regexp_full_match(parts[-1], '[0-9]+') THEN 'ip-address'
                WHEN rests.host = ending OR regexp_full_match(rest, '\.+') THEN 'malformed'
                ELSE 'web' END AS kind
    FROM referrer_classes JOIN rests ON rests.host IS NOT DISTINCT FROM referrer_classes.host
)
SELECT referrer, host, is_next, kind,
       if(kind = 'web', coalesce(array_to_string(array_pop_back(rest_parts), '.'), ''), '') AS subdomain,
       if(kind = 'web', rest_parts[-1], kind) AS domain_name,
       if(kind = 'web', ending, '') AS etld,
       domain_name || '.' || etld AS domain,
       if(subdomain = '', '', subdomain || '.') || domain AS full_domain
FROM kinds
