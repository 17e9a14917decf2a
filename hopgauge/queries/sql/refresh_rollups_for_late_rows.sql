SELECT late.* EXCLUDE (scope),
       IF(early.scope IS NULL, 'inserted', 'updated') AS change_kind,
       early.rsl_deviation AS old_rsl_deviation
FROM (SELECT * FROM rollups WHERE scope = 'tables') AS late
LEFT JOIN (SELECT * FROM rollups WHERE scope = 'early') AS early
  ON late.grain = early.grain AND late.datetime_key = early.datetime_key
 AND late.ne_alias = early.ne_alias AND late.ne_type IS NOT DISTINCT FROM early.ne_type
WHERE early.scope IS NULL
   OR late.rf_input_power IS DISTINCT FROM early.rf_input_power
   OR late.max_rx_level IS DISTINCT FROM early.max_rx_level
