SELECT datetime_key::DATE::TIMESTAMP AS datetime_key, ne_alias, ne_type,
       max(stored_level) AS rf_input_power, max(stored_power) AS max_rx_level,
       abs(max(stored_power)) - abs(max(stored_level)) AS rsl_deviation,
       count(DISTINCT datetime_key) AS n_hours
FROM legacy_rows
GROUP BY 1, 2, 3
