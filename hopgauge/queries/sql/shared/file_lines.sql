-- The non-empty data lines of accepted deliveries, bound to their own file's header.
WITH numbered AS (
  SELECT delivery_id, source_file, feed, status, header,
         unnest(lines) AS line_text, generate_subscripts(lines, 1)::INT AS line_no
  FROM feed_files
  WHERE accepted),
split AS (
  SELECT *, len(string_split(line_text, ','))::INT AS n_fields,
         IF(n_fields = len(header), string_split(line_text, ','), NULL) AS fields
  FROM numbered
  WHERE line_no > 1 AND line_text <> '')
SELECT *,
       fields[list_position(header, 'NodeName')] AS node_name,
       fields[list_position(header, 'Time')] AS time_text,
       fields[list_position(header, 'NeAlias')] AS ne_alias,
       fields[list_position(header, 'NeType')] AS ne_type,
       fields[list_position(header, 'Object')] AS object_address,
       fields[list_position(header, 'FarEndTID')] AS far_end_tid,
       fields[list_position(header, 'FailureDescription')] AS failure_description,
       fields[list_position(header, IF(feed = 'radio', 'MaxRxLevel', 'RFInputPower'))] AS level_text
FROM split
