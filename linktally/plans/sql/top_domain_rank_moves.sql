-- Each month's leading sites with their previous place.
WITH placed AS (
    SELECT period_start, domain, count(*) AS n,
           row_number() OVER (PARTITION BY period_start ORDER BY n DESC, domain) AS place
    FROM web_referrals
    GROUP BY period_start, domain
)
SELECT now.*, earlier.place AS previous_place, earlier.place - now.place AS places_gained,
       earlier.place IS NULL OR earlier.place > 100 AS is_entrant
FROM placed now
LEFT JOIN placed earlier ON earlier.domain = now.domain AND earlier.period_start + INTERVAL 1 MONTH = now.period_start
WHERE now.place <= 100
