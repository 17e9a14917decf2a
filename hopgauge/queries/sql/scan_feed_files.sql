WITH located AS (
  SELECT *,
         list_transform(
           ['Time', 'NeAlias', 'NeType', 'Object',
            IF(feed = 'radio', 'MaxRxLevel', 'RFInputPower')],
           lambda name: coalesce(list_position(header, name), 0)) AS shown
  FROM file_lines)
SELECT delivery_id, line_no, feed, n_fields,
       time_text, ne_alias, ne_type, object_address, level_text,
       CASE WHEN fields IS NOT NULL THEN coalesce(array_to_string(
         [header[i] || '=' || fields[i]
          FOR i IN range(1, n_fields + 1) IF NOT list_contains(shown, i)],
         ','), '') END AS other_fields
FROM located
