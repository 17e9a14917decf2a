WITH periods AS (
  SELECT ne_alias, object_address, datetime_key, bool_or(failed) AS failed
  FROM series_rows
  WHERE feed = 'radio'
  GROUP BY ALL)
SELECT datetime_key::DATE AS event_date, ne_alias, count(*) AS n_periods,
       count(*) FILTER (failed) AS n_failed,
       (n_periods - n_failed) / n_periods AS availability,
       count(DISTINCT object_address) FILTER (failed) AS n_addresses_hit
FROM periods
GROUP BY 1, 2
