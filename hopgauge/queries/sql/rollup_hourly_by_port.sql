SELECT date_trunc('hour', datetime_key) AS datetime_key, ne_alias, ne_type, slot, port,
       max(rf_input_power) AS rf_input_power, max(max_rx_level) AS max_rx_level,
       abs(max(max_rx_level)) - abs(max(rf_input_power)) AS rsl_deviation,
       count(DISTINCT datetime_key) AS n_times
FROM pairs
GROUP BY 1, 2, 3, 4, 5
