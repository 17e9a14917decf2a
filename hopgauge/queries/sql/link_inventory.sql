SELECT tid_a, tid_b,
       count(*) FILTER (near_tid = tid_a) AS n_rows_a,
       count(*) FILTER (near_tid = tid_b) AS n_rows_b,
       n_rows_a > 0 AND n_rows_b > 0 AS both_ends,
       count(DISTINCT object_address) AS n_addresses,
       min(datetime_key) AS first_seen, max(datetime_key) AS last_seen
FROM link_rows
GROUP BY 1, 2
