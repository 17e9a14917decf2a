SELECT datetime_key, ne_alias, ne_type,
       max(stored_level) AS rf_input_power, max(stored_power) AS max_rx_level,
       abs(max(stored_power)) - abs(max(stored_level)) AS rsl_deviation,
       max(stored_deviation) AS reported_deviation, count(*) AS n_copies
FROM legacy_rows
GROUP BY 1, 2, 3
