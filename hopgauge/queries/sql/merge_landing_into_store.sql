SELECT grain, datetime_key, ne_alias, ne_type,
       max(rf_input_power) FILTER (scope = 'merged') AS rf_input_power,
       max(max_rx_level) FILTER (scope = 'merged') AS max_rx_level,
       max(rsl_deviation) FILTER (scope = 'merged') AS rsl_deviation,
       CASE WHEN bool_and(scope = 'merged') THEN 'inserted'
            WHEN bool_and(scope = 'tables') THEN 'deleted'
            WHEN count(DISTINCT [rf_input_power, max_rx_level]) > 1 THEN 'updated'
            ELSE 'same' END AS change_kind
FROM rollups
WHERE scope IN ('tables', 'merged')
GROUP BY 1, 2, 3, 4
