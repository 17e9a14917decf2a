-- Every delivery with the feed that its name assigns it to.
SELECT *,
       CASE WHEN NOT ends_with(source_file, '.txt') THEN 'ignored'
            WHEN starts_with(source_file, 'SOEM1_TN_RADIO_LINK_POWER') THEN 'radio'
            WHEN starts_with(source_file, 'SOEM1_TN_RFInputPower') THEN 'rf'
            ELSE 'ignored' END AS feed
FROM landing_files
