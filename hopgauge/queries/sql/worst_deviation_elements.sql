SELECT datetime_key, ne_type,
       (row_number() OVER (PARTITION BY datetime_key, ne_type
                           ORDER BY round(abs(rsl_deviation), 6) DESC, ne_alias))::INT AS rank_no,
       ne_alias, rf_input_power, max_rx_level, rsl_deviation
FROM rollups
WHERE scope = 'tables' AND grain = 'day' AND rsl_deviation IS NOT NULL
QUALIFY rank_no <= 10
