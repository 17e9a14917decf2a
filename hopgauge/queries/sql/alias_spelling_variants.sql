WITH spellings AS (
  SELECT ne_alias,
         lower(regexp_replace(ne_alias, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS plain,
         count(*) FILTER (feed = 'radio') AS n_radio, count(*) FILTER (feed = 'rf') AS n_rf
  FROM feed_rows
  WHERE ne_alias <> ''
  GROUP BY ne_alias)
SELECT ne_alias,
       first_value(ne_alias) OVER (PARTITION BY plain ORDER BY n_radio + n_rf DESC, ne_alias)
         AS usual_alias,
       n_radio, n_rf
FROM spellings
QUALIFY ne_alias <> usual_alias
