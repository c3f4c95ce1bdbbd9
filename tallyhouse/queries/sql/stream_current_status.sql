SELECT client, ingested_at,
  min(ingested_at) OVER own AS first_seen,
  count(*) OVER own AS snapshots,
  cells.*
FROM valid
WINDOW own AS (PARTITION BY client)
QUALIFY place = max(place) OVER own
