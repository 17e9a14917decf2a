SELECT address AS object_address, generate_subscripts(slots, 1)::INT AS slot_no, link,
       near_tid AS tid, far_tid AS far_end_tid, unnest(slots) AS slot, port
FROM (SELECT DISTINCT address, link, near_tid, far_tid, coalesce(slots, [NULL]) AS slots, port
      FROM feed_rows
      WHERE feed = 'radio')
