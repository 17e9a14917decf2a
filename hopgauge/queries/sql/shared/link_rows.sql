-- The radio rows whose address names two terminals.
SELECT *, least(near_tid, far_tid) AS tid_a, greatest(near_tid, far_tid) AS tid_b
FROM feed_rows
WHERE feed = 'radio' AND near_tid NOT IN ('', far_tid)
