WITH faded AS (
  SELECT *, datetime_key > lag(datetime_key) OVER (
           PARTITION BY ne_alias, object_address ORDER BY datetime_key)
           + INTERVAL 15 MINUTE AS opens
  FROM receive_levels
  WHERE depth >= 10),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (
           PARTITION BY ne_alias, object_address ORDER BY datetime_key) AS fade
  FROM faded)
SELECT ne_alias, object_address, min(datetime_key) AS started_at, max(datetime_key) AS ended_at,
       count(*) AS n_readings, normal_level, min(level_dbm) AS min_level
FROM numbered
GROUP BY ne_alias, object_address, normal_level, fade
