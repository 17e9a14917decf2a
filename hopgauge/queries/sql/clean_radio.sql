SELECT network_sid, time_text AS datetime_key, time_text, ne_alias, ne_type, object_address,
       level_text AS max_rx_level, failure_description,
       link, near_tid AS tid, far_tid AS far_end_tid, unnest(slots) AS slot, port, line_id
FROM feed_rows
WHERE feed = 'radio' AND passes AND link IS NOT NULL
