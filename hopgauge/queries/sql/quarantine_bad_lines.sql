SELECT delivery_id, line_no, source_file, feed, outcome AS reason, line_text
FROM all_lines
WHERE line_id IS NULL AND outcome NOT IN ('loaded', 'filtered')
