WITH RECURSIVE fading AS (
  SELECT date_trunc('hour', datetime_key) AS hour_start,
         unnest([near_tid, far_tid]) AS tid, unnest([far_tid, near_tid]) AS neighbour, depth
  FROM receive_levels
  WHERE depth >= 10 AND near_tid NOT IN ('', far_tid)),
reach AS (
  SELECT hour_start, tid, tid AS start FROM fading
  UNION
  SELECT hour_start, neighbour, start
  FROM reach JOIN fading USING (hour_start, tid)
  WHERE start < neighbour)
SELECT hour_start, cluster_tid, count(DISTINCT tid) AS n_terminals,
       count(DISTINCT [tid, neighbour]) // 2 AS n_links, max(depth) AS max_depth
FROM fading
JOIN (SELECT hour_start, tid, min(start) AS cluster_tid FROM reach GROUP BY ALL)
  USING (hour_start, tid)
GROUP BY ALL
