-- One level per radio series and time, with the series' lower median and the depth below it.
SELECT ne_alias, object_address, near_tid, far_tid, datetime_key, max(level) AS level_dbm,
       quantile_disc(level_dbm, 0.5) OVER (PARTITION BY ne_alias, object_address) AS normal_level,
       round(normal_level - level_dbm, 6) AS depth
FROM series_rows
WHERE feed = 'radio' AND passes AND level IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
