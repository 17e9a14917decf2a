WITH versions AS (
  SELECT *, list_filter(lines[2:], lambda text: text <> '') AS body FROM feed_files WHERE accepted),
copies AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_id, text) AS copy_no
  FROM (SELECT delivery_id, unnest(body) AS text FROM versions)),
successors AS (
  SELECT delivery_id, source_file, lag(delivery_id) OVER arrivals AS previous_delivery_id,
         len(body) AS n_new, lag(len(body)) OVER arrivals AS n_old,
         header_line <> lag(header_line) OVER arrivals AS header_changed
  FROM versions
  WINDOW arrivals AS (PARTITION BY source_file ORDER BY arrived_at, delivery_id)),
compared AS (
  SELECT *, (SELECT count(*) FROM copies AS a JOIN copies AS b USING (text, copy_no)
             WHERE a.delivery_id = s.delivery_id
               AND b.delivery_id = s.previous_delivery_id) AS n_same
  FROM successors AS s
  WHERE previous_delivery_id IS NOT NULL)
SELECT delivery_id, source_file, previous_delivery_id, n_same,
       n_new - n_same AS n_added, n_old - n_same AS n_removed, header_changed
FROM compared
