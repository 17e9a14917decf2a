WITH layouts AS (
  SELECT feed, header_line, header, count(*) AS n_deliveries,
         min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived,
         first_value(header) OVER (PARTITION BY feed ORDER BY count(*) DESC, header_line) AS usual
  FROM feed_files
  WHERE header_line <> ''
  GROUP BY 1, 2, 3)
SELECT * EXCLUDE (header, usual),
       header = usual AS is_usual,
       coalesce(array_to_string(list_sort(list_distinct(
         [name FOR name IN header IF NOT list_contains(usual, name)])), ','), '') AS added_columns,
       coalesce(array_to_string(list_sort(list_distinct(
         [name FOR name IN usual IF NOT list_contains(header, name)])), ','), '') AS removed_columns
FROM layouts
