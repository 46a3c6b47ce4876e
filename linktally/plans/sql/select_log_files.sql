-- Which listed files the range reads.
SELECT file_name, file_month,
       coalesce(file_month BETWEEN DATE '2012-09-01' AND DATE '2015-05-01', false) AS selected,
       coalesce(file_month IN (DATE '2012-09-01', DATE '2015-05-01'), false) AS margin
FROM log_files JOIN file_months USING (file_name)
