-- The feed rows with a time, an element and an address.
SELECT * FROM feed_rows WHERE datetime_key IS NOT NULL AND ne_alias <> '' AND object_address <> ''
