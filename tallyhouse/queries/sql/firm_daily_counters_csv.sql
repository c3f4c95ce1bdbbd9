WITH snapshots AS (SELECT * FROM valid WHERE firm_id IS NOT NULL)
SELECT firm_id, client, ingested_at, date, cells.*
FROM snapshots
QUALIFY place = min(place) OVER (PARTITION BY firm_id, client, date)
UNION ALL
SELECT firm_id, client, ingested_at, date + 1, cells.*
FROM snapshots
ANTI JOIN (SELECT * FROM snapshots WHERE date = DATE '2024-10-31') today USING (firm_id, client)
WHERE date = DATE '2024-10-30'
QUALIFY place = max(place) OVER (PARTITION BY firm_id, client)
