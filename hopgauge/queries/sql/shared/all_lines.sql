-- Feed table rows (with a line_id) and lines of files, parsed, decoded and classified.
WITH stacked AS (
  SELECT 'radio' AS feed, * EXCLUDE (max_rx_level), max_rx_level AS level_text FROM radio_feed
  UNION ALL BY NAME
  SELECT 'rf' AS feed, * EXCLUDE (rf_input_power), rf_input_power AS level_text FROM rf_feed
  UNION ALL BY NAME
  SELECT * FROM file_lines),
parsed AS (
  SELECT *,
         CASE WHEN strftime(try_strptime(time_text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                     = time_text AND length(time_text) = 19 AND time_text >= '0001'
              THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS datetime_key,
         CASE WHEN regexp_full_match(level_text, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(level_text AS DOUBLE) END AS level,
         regexp_replace(far_end_tid, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS far_end,
         coalesce(IF(feed = 'radio', failure_description LIKE '%-%', far_end <> '----'),
                  feed = 'rf') AS passes,
         coalesce(failure_description <> '' AND failure_description NOT LIKE '%-%',
                  false) AS failed,
         (('0x' || md5(concat(ne_alias, ne_type))[1:8])::BIGINT & 2147483647)::INT AS network_sid,
         coalesce(object_address, '') AS address,
         split_part(coalesce(object_address, ''), '_', 1) AS head
  FROM stacked),
pieces AS (
  SELECT *,
         regexp_extract_all(address, '[^_]+') AS tokens,
         regexp_extract_all(head, '[^/]+') AS segments,
         list_transform(regexp_extract_all(split_part(head, '/', 2), '[^+]+'),
                        lambda s: IF(len(string_split(s, '.')) = 2, split_part(s, '.', 1), s))
           AS cut
  FROM parsed),
decoded AS (
  SELECT *,
         CASE WHEN head LIKE '%.%' AND len(string_split(head, '/')) = 3
                THEN concat(array_to_string(cut, '+'), '/', split_part(head, '/', 3))
              WHEN head LIKE '%.%' OR len(segments) < 2 THEN head
              WHEN len(segments) > 2 THEN segments[2] || '/' || segments[3] END AS link,
         IF(len(tokens) > 2, tokens[-2], '') AS near_tid,
         coalesce(tokens[-1], '') AS far_tid
  FROM pieces)
SELECT *,
       CASE WHEN feed = 'radio' THEN string_split(string_split(link, '/')[1], '+')
            WHEN address LIKE '%.%' THEN [regexp_extract(address, '^[^.]*/([^./]*)\.', 1)]
            WHEN address LIKE '%/%' THEN [split_part(address, '+', 1) || '+']
            ELSE [''] END AS slots,
       CASE WHEN feed = 'rf'
              THEN coalesce(regexp_extract(regexp_extract_all(address, '[^.]+')[2], '[^/]+'), '')
            WHEN link IS NOT NULL THEN split_part(link, '/', 2) END AS port,
       CASE WHEN n_fields <> len(header) THEN 'field_count'
            WHEN NOT passes THEN 'filtered'
            WHEN feed = 'radio' AND link IS NULL THEN 'address'
            WHEN datetime_key IS NULL THEN 'time'
            WHEN level_text <> '' AND level IS NULL THEN 'level'
            ELSE 'loaded' END AS outcome
FROM decoded
