WITH steps AS (
  SELECT *, lead(datetime_key) OVER series AS next_time, lead(level_dbm) OVER series AS next_level
  FROM receive_levels
  WINDOW series AS (PARTITION BY ne_alias, object_address ORDER BY datetime_key)),
ticks AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, datetime_key)
              + to_minutes(unnest([15, 30, 45, 60, 75])) AS tick
  FROM steps
  WHERE next_time <= datetime_key + INTERVAL 75 MINUTE)
SELECT ne_alias, object_address, datetime_key, level_dbm, false AS is_filled FROM steps
UNION ALL
SELECT ne_alias, object_address, tick,
       level_dbm + (next_level - level_dbm) * epoch(tick - datetime_key)
                     / epoch(next_time - datetime_key),
       true
FROM ticks
WHERE tick < next_time
