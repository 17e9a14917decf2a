SELECT ne_alias, object_address, datetime_key, line_id, arrived_at, level AS max_rx_level,
       failure_description,
       count(*) OVER reading AS n_versions,
       count(DISTINCT level) OVER reading > 1 AS is_conflict
FROM series_rows
WHERE feed = 'radio'
WINDOW reading AS (PARTITION BY ne_alias, object_address, datetime_key)
QUALIFY row_number() OVER (reading ORDER BY arrived_at DESC, line_id DESC) = 1
