-- What compact_fact_store returns, less its file counts.
SELECT feed, datetime_key::DATE AS event_date, count(DISTINCT arrived_at::DATE) AS n_loads,
       count(*) AS n_facts, count(DISTINCT source_file) AS n_source_files,
       min(level) AS min_level, max(level) AS max_level
FROM facts
GROUP BY 1, 2
