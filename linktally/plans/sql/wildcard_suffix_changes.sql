-- The hosts whose domain changes once wildcards and exceptions count.
WITH rules AS (
    SELECT starts_with(raw_line, '!') AS is_exception,
           string_split(rtrim(if(is_exception, raw_line[2:], raw_line), '.'), '.') AS rule
    FROM suffix_rules
    WHERE NOT starts_with(raw_line, '//')
), hosts AS (
    SELECT host, domain, string_split(host, '.') AS parts, unnest([string_split(host, '.')[-1], '*']) AS ending
    FROM split_hosts
    WHERE kind = 'web' AND NOT list_contains(string_split(host, '.'), '')
), matches AS (
    SELECT host, is_exception, len(rule) AS k
    FROM hosts JOIN rules ON rule[-1] = ending
    WHERE len(rule) <= len(parts)
      AND list_bool_and([rule[-i] IN ('*', parts[-i]) FOR i IN generate_series(1, len(rule))])
), lengths AS (
    SELECT host, domain, parts, coalesce(max(k) FILTER (is_exception) - 1, max(k), 1) + 1 AS n_labels
    FROM hosts LEFT JOIN matches USING (host)
    GROUP BY ALL
)
SELECT host, domain, if(len(parts) >= n_labels, array_to_string(parts[-n_labels:], '.'), NULL) AS strict_domain
FROM lengths
WHERE strict_domain IS DISTINCT FROM domain
