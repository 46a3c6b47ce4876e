-- The useful fields of every sound line.
SELECT line_id, client, date_text, doi, status, referrer FROM log_lines WHERE is_sound
