-- Every referrer with its site columns under the current suffix list.
SELECT * EXCLUDE (is_next) FROM edition_sites WHERE NOT is_next
