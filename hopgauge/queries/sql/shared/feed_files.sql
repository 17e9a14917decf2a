-- The deliveries of both feeds with their lines, their header and their status.
WITH split AS (
  SELECT *,
         regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\n|\r') AS lines,
         lines[1] AS header_line,
         string_split(header_line, ',') AS header,
         ['Time', 'NeAlias', 'NeType', 'Object']
           || IF(feed = 'radio', ['FailureDescription'], []) AS required
  FROM routed_files
  WHERE feed <> 'ignored'),
checked AS (
  SELECT *, list_filter(required, lambda name: NOT list_contains(header, name)) AS missing
  FROM split)
SELECT *,
       len(missing) = 0 AS accepted,
       CASE WHEN len(missing) > 0 THEN 'rejected'
            WHEN row_number() OVER (PARTITION BY source_file, len(missing) = 0
                                    ORDER BY arrived_at DESC, delivery_id DESC) = 1 THEN 'live'
            ELSE 'replaced' END AS status
FROM checked
