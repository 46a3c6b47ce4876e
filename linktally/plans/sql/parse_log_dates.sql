-- The date of every sound line.
SELECT line_id, date_form, event_time, event_date FROM log_lines WHERE is_sound
