SELECT * EXCLUDE (report_name) FROM reports WHERE report_name = 'report_daily_by_alias'
