SELECT network_sid, datetime_key, time_text, ne_alias, ne_type, object_address,
       level AS max_rx_level, failure_description, link, tid, far_end_tid, slot, port,
       source_file, delivery_id, line_no
FROM all_facts
WHERE feed = 'radio' AND line_id IS NULL
