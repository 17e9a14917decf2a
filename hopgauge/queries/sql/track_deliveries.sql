SELECT delivery_id, source_file, feed, arrived_at,
       (row_number() OVER arrivals)::INT AS delivery_no,
       row_number() OVER arrivals > 1 AS is_repeat,
       file_text = lag(file_text) OVER arrivals AS same_text,
       status
FROM feed_files
WINDOW arrivals AS (PARTITION BY source_file ORDER BY arrived_at, delivery_id)
