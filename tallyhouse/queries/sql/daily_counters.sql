SELECT * EXCLUDE (origin) FROM reports WHERE origin = 'history' ORDER BY date, client
