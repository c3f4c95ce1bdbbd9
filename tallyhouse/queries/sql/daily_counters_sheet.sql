WITH body AS (
  SELECT row_number() OVER (ORDER BY date, client) + 1 AS row_no,
    client,
    strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f+00:00') AS ingested_at,
    coalesce(COLUMNS(* EXCLUDE (origin, client, ingested_at))::VARCHAR, '')
  FROM reports
  WHERE origin = 'history'
)
SELECT * FROM body
UNION ALL
SELECT 1, alias(COLUMNS(body.* EXCLUDE (row_no))) FROM (SELECT 1) LEFT JOIN body ON false
