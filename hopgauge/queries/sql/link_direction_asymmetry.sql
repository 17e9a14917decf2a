WITH ends AS (
  SELECT near_tid, far_tid, datetime_key, max(level) AS level
  FROM link_rows
  WHERE passes AND level IS NOT NULL
  GROUP BY ALL)
SELECT a.near_tid AS tid_a, b.near_tid AS tid_b, a.datetime_key::DATE AS event_date,
       count(*) AS n_times, avg(a.level) AS mean_level_a, avg(b.level) AS mean_level_b,
       avg(abs(a.level - b.level)) AS mean_gap, max(abs(a.level - b.level)) AS max_gap
FROM ends AS a
JOIN ends AS b
  ON a.near_tid = b.far_tid AND a.far_tid = b.near_tid AND a.datetime_key = b.datetime_key
WHERE a.near_tid < b.near_tid
GROUP BY ALL
