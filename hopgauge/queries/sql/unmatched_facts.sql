SELECT feed, line_id, datetime_key, ne_alias, slot, port,
       CASE WHEN ne_alias IS NULL OR slot IS NULL OR port IS NULL THEN 'null_key'
            WHEN NOT EXISTS (FROM facts AS o WHERE o.feed <> f.feed
                               AND o.datetime_key = f.datetime_key
                               AND o.ne_alias = f.ne_alias) THEN 'no_element'
            WHEN NOT EXISTS (FROM facts AS o WHERE o.feed <> f.feed
                               AND o.datetime_key = f.datetime_key
                               AND o.ne_alias = f.ne_alias AND o.slot = f.slot) THEN 'no_slot'
            ELSE 'no_port' END AS reason
FROM facts AS f
WHERE NOT EXISTS (FROM facts AS o WHERE o.feed <> f.feed AND o.datetime_key = f.datetime_key
                    AND o.ne_alias = f.ne_alias AND o.slot = f.slot AND o.port = f.port)
