WITH delays AS (
  SELECT feed, nullif(node_name, '') AS node_name, datetime_key::DATE AS event_date,
         date_diff('second', datetime_key, date_trunc('second', arrived_at)) AS delay
  FROM feed_rows
  WHERE datetime_key IS NOT NULL)
SELECT feed, node_name, event_date, count(*) AS n_rows, count(*) FILTER (delay > 7200) AS n_late,
       list_sort(list(delay))[(count(*) + 1) // 2] AS p50_seconds,
       list_sort(list(delay))[(count(*) * 95 + 99) // 100] AS p95_seconds,
       max(delay) AS max_seconds
FROM delays
GROUP BY 1, 2, 3
