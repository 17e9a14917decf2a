SELECT * EXCLUDE (scope, grain) FROM rollups WHERE scope = 'tables' AND grain = 'day'
