SELECT rf.line_id AS rf_line_id, rf.datetime_key, rf.ne_alias, rf.slot, rf.port,
       rf.level AS rf_input_power, radio.line_id AS radio_line_id, radio.level AS max_rx_level,
       date_diff('second', radio.datetime_key, rf.datetime_key) AS skew_seconds
FROM facts AS rf
LEFT JOIN (SELECT * FROM facts WHERE feed = 'radio') AS radio
  ON radio.ne_alias = rf.ne_alias AND radio.slot = rf.slot AND radio.port = rf.port
 AND radio.datetime_key BETWEEN rf.datetime_key - INTERVAL 450 SECOND
                            AND rf.datetime_key + INTERVAL 450 SECOND
WHERE rf.feed = 'rf' AND rf.ne_alias IS NOT NULL AND rf.slot IS NOT NULL AND rf.port IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rf.line_id
                           ORDER BY abs(skew_seconds), radio.datetime_key, radio.line_id DESC) = 1
