SELECT feed, ne_alias, max(datetime_key) AS last_seen,
       date_diff('second', last_seen, max(last_seen) OVER ()) AS silent_seconds
FROM feed_rows
WHERE ne_alias <> '' AND datetime_key IS NOT NULL
GROUP BY 1, 2
QUALIFY silent_seconds > 3600
