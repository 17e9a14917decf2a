SELECT delivery_id, file.source_file, file.feed, file.status,
       len(list_filter(any_value(lines)[2:], lambda text: text <> '')) AS n_lines,
       count(*) FILTER (outcome NOT IN ('loaded', 'filtered')) AS n_quarantined,
       count(*) FILTER (outcome = 'filtered') AS n_filtered,
       count(*) FILTER (outcome = 'loaded') AS n_loaded,
       sum(IF(outcome = 'loaded', len(slots), 0))::BIGINT AS n_facts
FROM feed_files AS file LEFT JOIN all_lines USING (delivery_id)
GROUP BY 1, 2, 3, 4
