SELECT address AS object_address, slots[1] AS slot, port, count(*) AS n_rows
FROM feed_rows
WHERE feed = 'rf'
GROUP BY 1, 2, 3
