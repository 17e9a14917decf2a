SELECT network_sid, time_text AS datetime_key, node_name, time_text, ne_alias, ne_type,
       object_address, far_end_tid, level_text AS rf_input_power, slots[1] AS slot, port, line_id
FROM feed_rows
WHERE feed = 'rf' AND passes
