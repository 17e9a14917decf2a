SELECT ne_alias, object_address, datetime_key, line_id, level AS rf_input_power, ne_type,
       nullif(far_end_tid, '') AS far_end_tid, count(*) OVER series AS n_readings
FROM input_powers
WHERE ne_alias <> '' AND object_address <> ''
WINDOW series AS (PARTITION BY ne_alias, object_address)
QUALIFY row_number() OVER (series ORDER BY datetime_key DESC, arrived_at DESC, line_id DESC) = 1
