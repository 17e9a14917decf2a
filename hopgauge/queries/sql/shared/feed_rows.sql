-- The parsed rows of both feed tables.
SELECT * FROM all_lines WHERE line_id IS NOT NULL
