-- The parsed lines of the first delivery.
SELECT * FROM delivered_lines WHERE NOT is_resent
