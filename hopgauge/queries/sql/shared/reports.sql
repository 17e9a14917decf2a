-- The four reports on the rollups of the feed tables.
SELECT concat('report_', IF(grain = 'hour', 'hourly', 'daily'), '_by_', dimension) AS report_name,
       datetime_key,
       IF(dimension = 'alias', ne_alias, NULL) AS ne_alias,
       IF(dimension = 'type', ne_type, NULL) AS ne_type,
       max(rf_input_power) AS rf_input_power,
       max(max_rx_level) AS max_rx_level,
       max(rsl_deviation) AS rsl_deviation
FROM (SELECT *, unnest(['alias', 'type']) AS dimension FROM rollups WHERE scope = 'tables')
GROUP BY 1, 2, 3, 4
