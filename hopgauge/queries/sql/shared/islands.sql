-- Each terminal with the smallest terminal that it can reach.
WITH RECURSIVE reach AS (
  SELECT tid, tid AS start FROM neighbours GROUP BY tid HAVING tid < min(neighbour)
  UNION
  SELECT neighbour, start FROM reach JOIN neighbours USING (tid) WHERE start < neighbour)
SELECT tid, island, count(*) OVER (PARTITION BY island) AS island_size, n_neighbours
FROM (SELECT tid, min(start) AS island FROM reach GROUP BY tid)
JOIN (SELECT tid, count(*) AS n_neighbours FROM neighbours GROUP BY tid) USING (tid)
