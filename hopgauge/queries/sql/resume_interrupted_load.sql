SELECT feed, source_file, datetime_key::DATE AS event_date, delivery_id,
       count(*) AS n_facts, max(level) AS max_level
FROM all_facts
WHERE line_id IS NULL
GROUP BY ALL
