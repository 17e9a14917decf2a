WITH periods AS (
  SELECT ne_alias, object_address, datetime_key,
         arg_min(failure_description, line_id) FILTER (failed) AS cause
  FROM series_rows
  WHERE feed = 'radio'
  GROUP BY ALL),
numbered AS (
  SELECT *, count(*) FILTER (cause IS NULL) OVER series AS outage,
         lead(datetime_key) OVER series AS next_time
  FROM periods
  WINDOW series AS (PARTITION BY ne_alias, object_address ORDER BY datetime_key))
SELECT ne_alias, object_address, min(datetime_key) AS started_at, count(*) AS n_periods,
       arg_min(cause, datetime_key) AS first_cause,
       arg_max_null(next_time, datetime_key) AS recovered_at,
       date_diff('second', started_at, recovered_at) AS repair_seconds
FROM numbered
WHERE cause IS NOT NULL
GROUP BY ne_alias, object_address, outage
