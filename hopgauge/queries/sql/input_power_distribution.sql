SELECT ne_type, floor(level)::BIGINT AS bin_dbm, count(*) AS n_readings,
       sum(count(*)) OVER (PARTITION BY ne_type ORDER BY bin_dbm)
         / sum(count(*)) OVER (PARTITION BY ne_type) AS cumulative_share
FROM input_powers
GROUP BY 1, 2
