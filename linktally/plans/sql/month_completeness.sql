-- Per month and day of arrival: the resolutions that came in, and the share of the month that was in by then.
SELECT period_start, arrived_on, (arrived_on - last_day(period_start))::INT AS days_after, n,
       sum(n) OVER (PARTITION BY period_start ORDER BY arrived_on) / sum(n) OVER (PARTITION BY period_start)
           AS share_arrived
FROM (
    SELECT period_start, arrived_at::DATE AS arrived_on, count(*) AS n
    FROM referrals JOIN log_files USING (file_name)
    GROUP BY ALL
)
