WITH periods AS (
  SELECT DISTINCT feed, ne_alias, object_address,
         time_bucket(INTERVAL 15 MINUTE, datetime_key) AS period
  FROM series_rows)
SELECT feed, ne_alias, object_address,
       lag(period) OVER (PARTITION BY feed, ne_alias, object_address ORDER BY period)
         + INTERVAL 15 MINUTE AS gap_start,
       period AS gap_end,
       date_diff('minute', gap_start, period) // 15 AS n_missing
FROM periods
QUALIFY gap_start < period
