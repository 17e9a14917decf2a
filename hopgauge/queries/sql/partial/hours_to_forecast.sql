-- What forecast_hourly_level returns, less the forecast.
WITH peaks AS (
  SELECT ne_alias, object_address, date_trunc('hour', datetime_key) AS hour_start,
         max(level_dbm) AS peak
  FROM receive_levels
  GROUP BY ALL),
wanted AS (
  SELECT ne_alias, object_address, arg_max(peak, hour_start) AS naive_dbm,
         TIMESTAMP '2024-03-11' + to_hours(unnest(range(24))) AS hour_start
  FROM peaks
  WHERE peaks.hour_start < TIMESTAMP '2024-03-11'
  GROUP BY 1, 2
  HAVING count(*) >= 24)
SELECT ne_alias, object_address, hour_start, peak AS actual_dbm, naive_dbm
FROM wanted LEFT JOIN peaks USING (ne_alias, object_address, hour_start)
