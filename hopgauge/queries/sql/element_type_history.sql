WITH types AS (
  SELECT ne_alias, datetime_key, first(ne_type ORDER BY arrived_at DESC, line_id DESC) AS ne_type
  FROM feed_rows
  WHERE feed = 'rf' AND ne_alias <> '' AND ne_type <> '' AND datetime_key IS NOT NULL
  GROUP BY ALL),
changes AS (
  SELECT *, ne_type <> lag(ne_type) OVER (PARTITION BY ne_alias ORDER BY datetime_key) AS changed
  FROM types),
numbered AS (
  SELECT *, 1 + count(*) FILTER (changed) OVER (PARTITION BY ne_alias ORDER BY datetime_key) AS run
  FROM changes)
SELECT ne_alias, run::INT AS version_no, ne_type, min(datetime_key) AS valid_from,
       lead(min(datetime_key)) OVER (PARTITION BY ne_alias ORDER BY run) AS valid_to,
       count(*) AS n_times
FROM numbered
GROUP BY ne_alias, run, ne_type
