WITH snapshots AS (
  SELECT * REPLACE ((ingested_at AT TIME ZONE 'Europe/Madrid')::DATE AS date) FROM valid
)
SELECT client, ingested_at, date, cells.*
FROM snapshots
QUALIFY place = min(place) OVER (PARTITION BY client, date)
UNION ALL
SELECT client, ingested_at, date + 1, cells.*
FROM snapshots
ANTI JOIN (SELECT * FROM snapshots WHERE date = DATE '2024-10-31') today USING (client)
WHERE date = DATE '2024-10-30'
QUALIFY place = max(place) OVER (PARTITION BY client)
