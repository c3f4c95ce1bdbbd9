SELECT * EXCLUDE (origin)
FROM reports
WHERE origin = 'history' AND date > (ingested_at AT TIME ZONE 'UTC')::DATE
