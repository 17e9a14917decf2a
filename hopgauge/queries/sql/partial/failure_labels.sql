-- What predict_link_failure returns, less the risk.
SELECT ne_alias, object_address, datetime_key,
       EXISTS (FROM series_rows AS later
               WHERE feed = 'radio' AND failed AND later.ne_alias = reading.ne_alias
                 AND later.object_address = reading.object_address
                 AND epoch(later.datetime_key - reading.datetime_key) BETWEEN 1 AND 3600)
         AS will_fail
FROM receive_levels AS reading
WHERE datetime_key >= TIMESTAMP '2024-03-11'
