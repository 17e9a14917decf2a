WITH claims AS (
  SELECT DISTINCT feed, ne_alias, datetime_key, ne_type
  FROM feed_rows
  WHERE ne_alias <> '' AND ne_type <> '')
SELECT ne_alias, radio.ne_type AS radio_type, rf.ne_type AS rf_type, count(*) AS n_times,
       min(datetime_key) AS first_seen, max(datetime_key) AS last_seen
FROM claims AS radio JOIN claims AS rf USING (ne_alias, datetime_key)
WHERE radio.feed = 'radio' AND rf.feed = 'rf' AND radio.ne_type <> rf.ne_type
GROUP BY ALL
