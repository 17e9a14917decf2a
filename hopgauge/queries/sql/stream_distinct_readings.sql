SELECT DISTINCT ne_alias, object_address, datetime_key, level AS rf_input_power
FROM input_powers
WHERE ne_alias <> '' AND object_address <> ''
