-- The previous system's hourly table, with null for NaN.
SELECT datetime_key, ne_alias, ne_type,
       IF(isnan(rf_input_power), NULL, rf_input_power) AS stored_power,
       IF(isnan(max_rx_level), NULL, max_rx_level) AS stored_level,
       IF(isnan(rsl_deviation), NULL, rsl_deviation) AS stored_deviation
FROM legacy_hourly
