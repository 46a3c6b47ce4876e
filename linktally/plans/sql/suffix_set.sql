-- The suffixes of the current list.
SELECT suffix, n_labels, is_rule FROM edition_suffixes WHERE NOT is_next
