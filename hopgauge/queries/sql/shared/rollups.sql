-- Both rollups over four sets of facts: the feed tables, their early arrivals, the delivered
-- files, and the tables with the files merged in.
WITH scoped AS (
  SELECT 'tables' AS scope, * FROM facts
  UNION ALL
  SELECT 'early', * FROM facts WHERE arrived_at < TIMESTAMP '2024-03-11'
  UNION ALL
  SELECT unnest(['files', 'merged']), * FROM all_facts WHERE line_id IS NULL
  UNION ALL
  SELECT 'merged', * FROM facts
  ANTI JOIN (SELECT feed, source_file FROM feed_files WHERE accepted) USING (feed, source_file))
SELECT scope, grain, date_trunc(grain, datetime_key)::TIMESTAMP AS datetime_key, ne_alias,
       rf.ne_type, max(rf.level) AS rf_input_power, max(radio.level) AS max_rx_level,
       abs(max(radio.level)) - abs(max(rf.level)) AS rsl_deviation
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM scoped WHERE feed = 'radio') AS radio
JOIN scoped AS rf USING (scope, datetime_key, ne_alias, slot, port)
WHERE rf.feed = 'rf'
GROUP BY 1, 2, 3, 4, 5
