SELECT ne_alias, object_address, datetime_key, level_dbm,
       count(*) OVER baseline AS n_baseline,
       avg(level_dbm) OVER baseline AS baseline_mean,
       greatest(stddev_samp(level_dbm) OVER baseline, 0.5) AS baseline_spread,
       (level_dbm - baseline_mean) / baseline_spread AS score
FROM receive_levels
WINDOW baseline AS (PARTITION BY ne_alias, object_address ORDER BY datetime_key
                    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING)
QUALIFY n_baseline >= 24 AND round(abs(score), 6) > 4
