SELECT delivery_id, source_file, feed,
       IF(header_line = '', 0, len(header))::INT AS n_columns,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       accepted
FROM feed_files
