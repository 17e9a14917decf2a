WITH timed AS (
  SELECT *, date_trunc('month', datetime_key)::DATE AS month_start,
         (epoch(datetime_key) - epoch(month_start)) / 86400 AS elapsed
  FROM receive_levels),
fitted AS (
  SELECT ne_alias, object_address, month_start, count(*) AS n_readings,
         avg(level_dbm) AS mean_level, regr_slope(level_dbm, elapsed) AS slope,
         regr_intercept(level_dbm, elapsed) + slope * max(elapsed) AS fitted_last
  FROM timed
  GROUP BY 1, 2, 3)
SELECT * EXCLUDE (slope, fitted_last), IF(abs(slope) < 1e-9, 0, slope) AS slope_db_per_day,
       fitted_last
FROM fitted
WHERE n_readings >= 96
