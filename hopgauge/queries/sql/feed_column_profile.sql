WITH cells AS (
  SELECT 'radio' AS feed, column_name, text FROM radio_feed
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    node_name, unit_position, id_log_num, time_text, ne_alias, ne_type, object_address,
    max_rx_level, failure_description))
  UNION ALL
  SELECT 'rf', column_name, text FROM rf_feed
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    node_name, unit_position, id_log_num, time_text, ne_alias, ne_type, object_address,
    far_end_tid, rf_input_power, mean_rx_level_1m, failure_description)))
SELECT feed, column_name, count(*) AS n_rows,
       count(*) FILTER (text IS NULL) AS n_null,
       count(*) FILTER (text = '') AS n_empty,
       count(*) FILTER (regexp_matches(text, '^[\s\v\x{85}\pZ]|[\s\v\x{85}\pZ]$')) AS n_padded,
       count(DISTINCT text) AS n_distinct,
       max(length(text))::INT AS max_length,
       CASE WHEN column_name = 'time_text'
              THEN (SELECT count(*) FROM feed_rows AS parsed
                    WHERE parsed.feed = cells.feed AND time_text <> '' AND datetime_key IS NULL)
            WHEN column_name IN ('max_rx_level', 'rf_input_power', 'mean_rx_level_1m')
              THEN count(*) FILTER (NOT regexp_full_match(text, '|[+-]?[0-9]+(\.[0-9]+)?'))
       END AS n_malformed
FROM cells
GROUP BY 1, 2
