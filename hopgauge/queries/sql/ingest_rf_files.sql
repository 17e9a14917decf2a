SELECT network_sid, datetime_key, node_name, time_text, ne_alias, ne_type, object_address,
       far_end_tid, level AS rf_input_power, slot, port, source_file, delivery_id, line_no
FROM all_facts
WHERE feed = 'rf' AND line_id IS NULL
