WITH sorted AS (
  SELECT ne_alias, object_address, count(*) AS n_readings, normal_level,
         list(level_dbm ORDER BY level_dbm) AS levels
  FROM receive_levels
  GROUP BY ALL)
SELECT * EXCLUDE (levels),
       normal_level - levels[n_readings // 10 + 1] AS margin_90_db,
       normal_level - levels[n_readings // 100 + 1] AS margin_99_db,
       normal_level - levels[1] AS margin_100_db
FROM sorted
