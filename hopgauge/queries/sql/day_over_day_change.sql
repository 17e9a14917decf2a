WITH daily AS (SELECT * FROM reports WHERE report_name = 'report_daily_by_alias')
SELECT today.* EXCLUDE (report_name, ne_type),
       round(today.rf_input_power - yesterday.rf_input_power, 6) AS rf_change,
       round(today.max_rx_level - yesterday.max_rx_level, 6) AS rx_change,
       round(today.rsl_deviation - yesterday.rsl_deviation, 6) + 0 AS deviation_change
FROM daily AS today
LEFT JOIN daily AS yesterday
  ON today.ne_alias = yesterday.ne_alias
 AND today.datetime_key = yesterday.datetime_key + INTERVAL 1 DAY
