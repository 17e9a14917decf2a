WITH arrivals AS (
  SELECT pairs.* REPLACE (date_trunc('hour', datetime_key) AS datetime_key),
         greatest(radio.arrived_at, rf.arrived_at) AS known_at
  FROM pairs
  JOIN radio_feed AS radio ON radio.line_id = radio_line_id
  JOIN rf_feed AS rf ON rf.line_id = rf_line_id),
refreshes AS (
  SELECT datetime_key, ne_alias, ne_type, known_at,
         max(max_rx_level) OVER so_far AS peak_level, max(rf_input_power) OVER so_far AS peak_power
  FROM arrivals
  WINDOW so_far AS (PARTITION BY datetime_key, ne_alias, ne_type ORDER BY known_at)),
versions AS (
  SELECT datetime_key, ne_alias, ne_type, min(known_at) AS known_at,
         abs(peak_level) - abs(peak_power) AS deviation
  FROM refreshes
  GROUP BY datetime_key, ne_alias, ne_type, peak_level, peak_power)
SELECT datetime_key, ne_alias, ne_type, min(known_at) AS appeared_at, max(known_at) AS settled_at,
       count(*) AS n_versions, arg_max_null(deviation, known_at) AS rsl_deviation,
       max(deviation) AS highest_deviation
FROM versions
GROUP BY 1, 2, 3
