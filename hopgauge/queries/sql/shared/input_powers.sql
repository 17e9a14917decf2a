-- The usable RF readings.
SELECT * REPLACE (nullif(ne_type, '') AS ne_type)
FROM feed_rows
WHERE feed = 'rf' AND passes AND level IS NOT NULL AND datetime_key IS NOT NULL
