WITH far_ends AS (
  SELECT ne_alias, object_address, datetime_key,
         first(far_end ORDER BY arrived_at DESC, line_id DESC) AS far_end
  FROM series_rows
  WHERE feed = 'rf' AND far_end NOT IN ('', '----')
  GROUP BY ALL)
SELECT ne_alias, object_address, datetime_key AS changed_at,
       lag(datetime_key) OVER series AS previous_seen,
       lag(far_end) OVER series AS old_far_end, far_end AS new_far_end
FROM far_ends
WINDOW series AS (PARTITION BY ne_alias, object_address ORDER BY datetime_key)
QUALIFY old_far_end <> far_end
