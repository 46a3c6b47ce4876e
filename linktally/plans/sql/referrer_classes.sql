-- Every referrer in either delivery with its class and host.
WITH trimmed AS (
    SELECT referrer, lower(regexp_replace(referrer, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS text
    FROM (SELECT DISTINCT referrer FROM delivered_fields WHERE is_sound)
), halves AS (
    SELECT *, regexp_extract(split_part(regexp_replace(text, '^url:', ''), '#', 1),
                             '(?s)^([a-z]+):(.*)', ['scheme', 'rest']) AS url
    FROM trimmed
), authorities AS (
    SELECT *, string_split(regexp_extract(url.rest, '^//([^/?]*)', 1), '@') AS pieces FROM halves
), hosts AS (
    SELECT referrer, text, CASE
        WHEN text = '' OR starts_with(referrer, 'file:') THEN NULL
        WHEN url.scheme = 'mailto' THEN if(regexp_matches(url.rest, '[^\x00-\x20]'), '', NULL)
        WHEN url.scheme = 'jar' THEN if(contains(url.rest, '!/'), '', NULL)
        WHEN url.scheme NOT IN ('http', 'https', 'ftp', 'file', 'jrt') THEN NULL
        WHEN NOT starts_with(url.rest, '//') OR starts_with(url.rest, '////') OR len(pieces) > 2 THEN ''
        WHEN regexp_full_match(pieces[-1], '(\[[0-9a-f.]*:[0-9a-f.]*:[0-9a-f:.]*\]|([^\[:][^:]*)?)(:(-1|\d{0,9}))?')
            THEN regexp_extract(pieces[-1], '^(\[.*\]|[^:]*)', 1)
        END AS host
    FROM authorities
)
SELECT referrer, host,
       CASE WHEN text = '' THEN 'no-reffer' WHEN starts_with(referrer, 'file:') THEN 'local-file'
            WHEN host IS NULL THEN 'malformed' ELSE 'url' END AS ref_class
FROM hosts
