SELECT delivery_id, source_file, feed,
       IF(feed = 'ignored', NULL, left(source_file, -4)) AS source_stem,
       strlen(file_text) AS n_bytes
FROM routed_files
