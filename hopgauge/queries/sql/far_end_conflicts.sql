SELECT pairs.ne_alias, pairs.slot, pairs.port,
       regexp_replace(radio.far_tid, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
         AS radio_far_end,
       rf.far_end AS rf_far_end,
       count(DISTINCT pairs.datetime_key) AS n_times,
       min(pairs.datetime_key) AS first_seen, max(pairs.datetime_key) AS last_seen
FROM pairs
JOIN feed_rows AS radio ON radio.feed = 'radio' AND radio.line_id = radio_line_id
JOIN feed_rows AS rf ON rf.feed = 'rf' AND rf.line_id = rf_line_id
WHERE contains(rtrim(radio.object_address, '_'), '_')
  AND radio_far_end NOT IN ('', rf_far_end) AND rf_far_end <> ''
GROUP BY 1, 2, 3, 4, 5
