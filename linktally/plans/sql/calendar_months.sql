-- The months from 2012-10 to 2015-04.
SELECT unnest(generate_series(DATE '2012-10-01', DATE '2015-04-01', INTERVAL 1 MONTH))::DATE AS period_start
