-- The facts of the feed tables.
SELECT * FROM all_facts WHERE line_id IS NOT NULL
