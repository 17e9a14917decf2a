WITH low AS (
  SELECT *, datetime_key > lag(datetime_key) OVER (PARTITION BY ne_alias ORDER BY datetime_key)
                             + INTERVAL 30 MINUTE AS opens
  FROM input_powers
  WHERE level < -70 AND ne_alias <> ''),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ne_alias ORDER BY datetime_key) AS alarm
  FROM low)
SELECT ne_alias, min(datetime_key) AS started_at, max(datetime_key) AS ended_at,
       count(*) AS n_readings, min(level) AS min_power
FROM numbered
GROUP BY ne_alias, alarm
