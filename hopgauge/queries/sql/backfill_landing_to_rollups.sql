SELECT * EXCLUDE (scope) FROM rollups WHERE scope = 'files'
