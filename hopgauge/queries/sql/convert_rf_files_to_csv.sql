WITH written AS (
  SELECT source_file, header, 1 AS line_no, 'Network_SID' AS first_field,
         'DateTime_Key' AS time_text, header AS fields, 'Slot,Port' AS decoded
  FROM feed_files
  WHERE feed = 'rf' AND status = 'live'
  UNION ALL
  SELECT source_file, header, line_no, network_sid::VARCHAR, time_text, fields,
         slots[1] || ',' || port
  FROM all_lines
  WHERE feed = 'rf' AND status = 'live' AND outcome IN ('loaded', 'time', 'level'))
SELECT left(source_file, -4) || '.csv' AS csv_name, line_no, first_field,
       array_to_string(
         [time_text]
           || list_filter(fields, lambda field, i: upper(header[i]) NOT IN
                          ('POSITION', 'MEANRXLEVEL1M', 'IDLOGNUM', 'FAILUREDESCRIPTION'))
           || [decoded], ',') AS rest
FROM written
