-- The lines of both deliveries with their fields; is_sound tells whether a line has nine.
WITH delivered AS (
    SELECT false AS is_resent, * FROM access_log UNION ALL SELECT true, * FROM resent_log
), cut AS (
    SELECT *, regexp_extract(
        raw_line,
        '^' || repeat('([^"]{1,2}|[^"][^ ]*[^"]|"[^"]*") ', 8) || '([^"]{1,2}|[^"][^ ]*[^"]|"[^"]*")$',
        ['f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7', 'f8', 'f9']) AS fields
    FROM delivered
)
SELECT is_resent, line_id, file_name, raw_line, coalesce(fields.f1 <> '', false) AS is_sound,
       trim(fields.f1, '"') AS client, trim(fields.f3, '"') AS date_text, trim(fields.f7, '"') AS doi,
       trim(fields.f8, '"') AS status, trim(fields.f9, '"') AS referrer
FROM cut
