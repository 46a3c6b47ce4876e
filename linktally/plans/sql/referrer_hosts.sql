-- Every referrer with its class, host and number of lines.
SELECT referrer, ref_class, host, count(*) AS n
FROM log_lines JOIN referrer_classes USING (referrer)
WHERE is_sound
GROUP BY ALL
