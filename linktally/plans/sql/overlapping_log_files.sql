-- The pairs of files that share sound lines.
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS n
    FROM (SELECT DISTINCT file_name, raw_line FROM log_lines WHERE is_sound)
)
SELECT a.file_name AS file_a, b.file_name AS file_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / least(a.n, b.n) AS containment
FROM contents a JOIN contents b ON a.raw_line = b.raw_line AND a.file_name < b.file_name
GROUP BY 1, 2, 3, 4
