WITH elements AS (
  SELECT nullif(ne_alias, '') AS ne_alias, nullif(ne_type, '') AS ne_type, network_sid,
         count(*) FILTER (feed = 'radio') AS n_radio, count(*) FILTER (feed = 'rf') AS n_rf,
         min(datetime_key) AS first_seen, max(datetime_key) AS last_seen
  FROM feed_rows
  GROUP BY 1, 2, 3)
SELECT ne_alias, ne_type, network_sid, count(*) OVER (PARTITION BY network_sid) AS n_sharing,
       n_radio, n_rf, first_seen, last_seen
FROM elements
