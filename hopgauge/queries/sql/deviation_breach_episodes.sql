WITH breaches AS (
  SELECT *, datetime_key - to_hours(
           row_number() OVER (PARTITION BY ne_alias, ne_type ORDER BY datetime_key)) AS episode
  FROM rollups
  WHERE scope = 'tables' AND grain = 'hour' AND round(abs(rsl_deviation), 6) > 3)
SELECT ne_alias, ne_type, min(datetime_key) AS first_hour, max(datetime_key) AS last_hour,
       count(*) AS n_hours, max(abs(rsl_deviation)) AS peak_deviation
FROM breaches
GROUP BY ne_alias, ne_type, episode
HAVING count(*) >= 3
