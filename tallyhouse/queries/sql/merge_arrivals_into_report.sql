SELECT * EXCLUDE (origin) FROM reports WHERE origin = 'merged'
