-- The referrals of both deliveries from 2012-10 to 2015-04.
SELECT *, concat_ws('-', year(event_date), month(event_date)) AS period
FROM delivered_lines JOIN sites USING (referrer)
WHERE file_month BETWEEN DATE '2012-09-01' AND DATE '2015-05-01'
  AND event_date BETWEEN DATE '2012-10-01' AND DATE '2015-04-30'
