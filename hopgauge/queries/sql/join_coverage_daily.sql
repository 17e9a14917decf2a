WITH points AS (
  SELECT datetime_key, ne_alias, slot, port,
         count(*) FILTER (feed = 'radio') AS n_radio, count(*) FILTER (feed = 'rf') AS n_rf
  FROM facts
  WHERE ne_alias IS NOT NULL AND slot IS NOT NULL AND port IS NOT NULL
  GROUP BY ALL)
SELECT datetime_key::DATE AS event_date, ne_alias,
       count(*) FILTER (n_radio * n_rf > 0) AS n_both,
       count(*) FILTER (n_rf = 0) AS n_radio_only,
       count(*) FILTER (n_radio = 0) AS n_rf_only,
       sum(n_radio * n_rf)::BIGINT AS n_pairs,
       n_both / count(*) AS match_rate
FROM points
GROUP BY 1, 2
