WITH RECURSIVE distances(tid, hub_tid, hops, next_hop) USING KEY (tid) AS (
  SELECT first(tid ORDER BY n_neighbours DESC, tid) AS hub, hub, 0, NULL::VARCHAR
  FROM islands
  GROUP BY island
  UNION ALL
  SELECT neighbour, min(hub_tid), min(hops) + 1, min(tid)
  FROM distances JOIN neighbours USING (tid)
  WHERE neighbour NOT IN (SELECT tid FROM recurring.distances)
  GROUP BY neighbour)
SELECT * FROM distances
