-- The values that approx_input_power_percentiles takes its estimates from.
SELECT datetime_key::DATE AS event_date, ne_type, list(level ORDER BY level) AS powers
FROM input_powers
GROUP BY ALL
