WITH spans AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, datetime_key)
           - to_minutes(unnest([0, 15, 30, 45])) AS span_start,
         nullif(ne_type, '') AS ne_type, failed
  FROM feed_rows
  WHERE feed = 'radio' AND datetime_key IS NOT NULL)
SELECT span_start, ne_type, count(*) AS n_rows, count(*) FILTER (failed) AS n_failed,
       n_failed / n_rows AS failed_share
FROM spans
GROUP BY 1, 2
