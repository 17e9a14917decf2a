WITH outcomes AS (
  SELECT feed, nullif(ne_type, '') AS ne_type, nullif(ne_alias, '') AS ne_alias,
         CASE WHEN feed = 'radio' AND coalesce(failure_description, '') = '' THEN 'dropped_missing'
              WHEN NOT passes THEN 'dropped'
              WHEN feed = 'radio' AND failure_description <> '-' THEN 'kept_with_text'
              WHEN feed = 'rf' AND coalesce(far_end_tid, '') = '' THEN 'kept_missing'
              ELSE 'kept' END AS outcome
  FROM feed_rows)
SELECT feed, ne_type, outcome, count(*) AS n_rows, count(DISTINCT ne_alias) AS n_elements,
       count(*) / sum(count(*)) OVER (PARTITION BY feed, ne_type) AS row_share
FROM outcomes
GROUP BY 1, 2, 3
