WITH causes AS (
  SELECT nullif(ne_type, '') AS ne_type,
         translate(failure_description,
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS cause,
         count(*) AS n_rows, count(DISTINCT nullif(ne_alias, '')) AS n_elements
  FROM feed_rows
  WHERE feed = 'radio' AND failed
  GROUP BY 1, 2)
SELECT *, (row_number() OVER ranking)::INT AS rank_no,
       sum(n_rows) OVER ranking / sum(n_rows) OVER (PARTITION BY ne_type) AS cumulative_share
FROM causes
WINDOW ranking AS (PARTITION BY ne_type ORDER BY n_rows DESC, cause)
