-- The profiles that cluster_daily_profiles sorts into clusters.
WITH hours AS (
  SELECT ne_alias, object_address, normal_level, hour(datetime_key) AS hour_no,
         count(*) AS n, quantile_disc(level_dbm, 0.5) - normal_level AS shape
  FROM receive_levels
  GROUP BY 1, 2, 3, 4)
SELECT ne_alias, object_address, sum(n) AS n_readings, normal_level,
       list(shape ORDER BY hour_no) AS profile
FROM hours
GROUP BY ALL
HAVING count(*) = 24
