-- Each radio fact of the feed tables with each RF fact of the same port and instant.
SELECT datetime_key, ne_alias, slot, port, rf.ne_type,
       radio.line_id AS radio_line_id, rf.line_id AS rf_line_id,
       radio.level AS max_rx_level, rf.level AS rf_input_power
FROM facts AS radio JOIN facts AS rf USING (datetime_key, ne_alias, slot, port)
WHERE radio.feed = 'radio' AND rf.feed = 'rf'
