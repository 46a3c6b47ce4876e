-- The lines of both deliveries with their fields, file month, status class and time.
WITH zones(zone_name, hours) AS (
    VALUES ('UTC', 0), ('GMT', 0), ('Z', 0),
           ('EST', -5), ('EDT', -4), ('MST', -7), ('MDT', -6), ('PST', -8), ('PDT', -7),
           ('AKST', -9), ('AKDT', -8), ('HST', -10),
           ('WET', 0), ('WEST', 1), ('BST', 1), ('CET', 1), ('CEST', 2), ('EET', 2), ('EEST', 3),
           ('WAT', 1), ('SAST', 2), ('EAT', 3), ('PKT', 5), ('HKT', 8), ('SGT', 8), ('JST', 9), ('KST', 9),
           ('AWST', 8), ('ACST', 9.5), ('ACDT', 10.5), ('AEST', 10), ('AEDT', 11), ('NZST', 12), ('NZDT', 13)
), matched AS (
    SELECT *,
        regexp_extract(date_text,
            '(?i)^(?:mon|tue|wed|thu|fri|sat|sun) ([a-z]{3}) (\d\d?) (\d\d?):(\d\d?):(\d\d?) '
                || '([+-]\d{4}|[a-z]{3,4}) (\d{4})',
            ['mo', 'd', 'h', 'mi', 's', 'z', 'y']) AS worded,
        regexp_extract(date_text,
            '^(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)\.\d+(Z|[+-]\d{4}|'
                || '(?i:UTC|GMT|[WCE]ES?T|(?:[EMP]|A[KCE]|NZ)[SD]T|(?:[BHJK]|SA|AW)ST|[WE]AT|[PH]KT|SGT))',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'z']) AS numbered
    FROM delivered_fields
), parts AS (
    SELECT *,
        CASE WHEN worded.y <> '' THEN 1 WHEN numbered.z = 'Z' THEN 3 ELSE 2 END AS form,
        try_cast(worded.y || numbered.y AS INT) AS y,
        coalesce(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                               lower(worded.mo)), try_cast(numbered.mo AS INT)) AS mo,
        try_cast(worded.d || numbered.d AS INT) AS d,
        try_cast(worded.h || numbered.h AS INT) AS h,
        try_cast(worded.mi || numbered.mi AS INT) AS mi,
        try_cast(worded.s || numbered.s AS INT) AS s,
        upper(worded.z || numbered.z) AS z
    FROM matched
), timed AS (
    SELECT *,
        CASE WHEN y > 0 AND h < 24 AND mi < 60 AND s < 60 THEN
            try(make_date(y, mo, d))::TIMESTAMP + to_seconds(h * 3600 + mi * 60 + s - coalesce(
                (hours * 3600)::INT,
                CASE WHEN try_cast(z[2:3] AS INT) < 24 AND try_cast(z[4:5] AS INT) < 60
                     THEN if(z[1] = '-', -60, 60) * (try_cast(z[2:3] AS INT) * 60 + try_cast(z[4:5] AS INT)) END))
        END AS event_time
    FROM parts LEFT JOIN zones ON zone_name = z
)
SELECT is_resent, line_id, file_name, file_month, raw_line, is_sound, client, date_text, doi, status, referrer,
       lower(split_part(status, '/', 1)) AS status_class,
       CASE WHEN event_time IS NOT NULL THEN form END AS date_form,
       event_time, event_time::DATE AS event_date, date_trunc('month', event_time)::DATE AS period_start
FROM timed JOIN file_months USING (file_name)
