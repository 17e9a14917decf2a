-- The numbers that approx_active_ports estimates.
SELECT grain, date_trunc(grain, datetime_key)::DATE AS period_start, count(*) AS n_readings,
       count(DISTINCT [ne_alias, object_address]) AS n_ports
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM input_powers)
WHERE ne_alias <> '' AND object_address <> ''
GROUP BY ALL
