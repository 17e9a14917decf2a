-- What estimate_missing_levels returns, less the estimate.
SELECT radio_line_id, datetime_key, ne_alias, max(rf_input_power) AS rf_input_power,
       max_rx_level AS actual_dbm
FROM pairs
WHERE pairs.rf_input_power IS NOT NULL
  AND (max_rx_level IS NULL OR datetime_key >= TIMESTAMP '2024-03-11')
GROUP BY ALL
