-- The facts of the feed tables and of the deliveries in force.
SELECT feed, network_sid, datetime_key, time_text, level, line_id, arrived_at, delivery_id, line_no,
       nullif(node_name, '') AS node_name,
       nullif(ne_alias, '') AS ne_alias,
       nullif(ne_type, '') AS ne_type,
       nullif(object_address, '') AS object_address,
       nullif(failure_description, '') AS failure_description,
       nullif(link, '') AS link,
       nullif(near_tid, '') AS tid,
       nullif(IF(feed = 'radio', far_tid, far_end_tid), '') AS far_end_tid,
       nullif(slot, '') AS slot,
       nullif(port, '') AS port,
       nullif(source_file, '') AS source_file
FROM (SELECT *, unnest(slots) AS slot
      FROM all_lines
      WHERE outcome = 'loaded' AND (line_id IS NOT NULL OR status = 'live'))
