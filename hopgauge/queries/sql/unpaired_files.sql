WITH names AS (
  SELECT feed, source_file, accepted FROM feed_files
  UNION
  SELECT 'radio', source_file, true FROM radio_feed
  WHERE starts_with(source_file, 'SOEM1_TN_RADIO_LINK_POWER') AND ends_with(source_file, '.txt')
  UNION
  SELECT 'rf', source_file, true FROM rf_feed
  WHERE starts_with(source_file, 'SOEM1_TN_RFInputPower') AND ends_with(source_file, '.txt')),
states AS (SELECT *, IF(accepted, 'present', 'rejected') AS state FROM names)
SELECT regexp_replace(source_file, '^SOEM1_TN_(RADIO_LINK_POWER|RFInputPower)', '') AS name_suffix,
       coalesce(min(state) FILTER (feed = 'radio'), 'absent') AS radio_state,
       coalesce(min(state) FILTER (feed = 'rf'), 'absent') AS rf_state
FROM states
GROUP BY 1
HAVING radio_state <> 'present' OR rf_state <> 'present'
