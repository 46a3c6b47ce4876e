-- The suffixes of both editions of the list.
WITH rules AS (
    SELECT is_next, string_split(rtrim(raw_line, '.'), '.') AS parts
    FROM (SELECT false AS is_next, raw_line FROM suffix_rules UNION ALL SELECT true, raw_line FROM suffix_rules_next)
    WHERE rtrim(raw_line, '.') <> '' AND NOT starts_with(raw_line, '//') AND NOT starts_with(raw_line, '!')
)
SELECT is_next, array_to_string(parts[-k:], '.') AS suffix, k::INT AS n_labels, bool_or(k = len(parts)) AS is_rule
FROM (SELECT *, unnest(generate_series(1, len(parts))) AS k FROM rules)
GROUP BY ALL
