SELECT ne_alias, slot, radio.port AS radio_port, rf.port AS rf_port,
       count(DISTINCT datetime_key) AS n_times,
       min(datetime_key) AS first_seen, max(datetime_key) AS last_seen
FROM facts AS radio
JOIN facts AS rf USING (datetime_key, ne_alias, slot)
ANTI JOIN pairs USING (datetime_key, ne_alias, slot)
WHERE radio.feed = 'radio' AND rf.feed = 'rf' AND radio.port <> rf.port
GROUP BY 1, 2, 3, 4
