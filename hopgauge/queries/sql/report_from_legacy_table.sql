SELECT dimension, datetime_key,
       IF(dimension = 'NeAlias', ne_alias, NULL) AS ne_alias,
       IF(dimension = 'NeType', ne_type, NULL) AS ne_type,
       max(stored_power) AS rf_input_power,
       max(stored_level) AS max_rx_level,
       max(stored_deviation) AS rsl_deviation
FROM (SELECT *, unnest(['NeAlias', 'NeType']) AS dimension FROM legacy_rows)
GROUP BY 1, 2, 3, 4
