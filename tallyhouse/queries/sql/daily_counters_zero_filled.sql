SELECT client, ingested_at, date,
  coalesce(COLUMNS(* EXCLUDE (origin, client, ingested_at, date)), 0)
FROM reports
WHERE origin = 'history'
