-- What export_reports_json returns, less the JSON text.
SELECT * FROM reports
