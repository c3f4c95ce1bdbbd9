WITH snapshots AS (SELECT * FROM stamped WHERE origin = 'history' AND partnership_id IS NOT NULL)
SELECT partnership_id, client, ingested_at, date, cells.*
FROM snapshots
QUALIFY place = min(place) OVER (PARTITION BY partnership_id, date)
UNION ALL
SELECT partnership_id, client, ingested_at, date + 1, cells.*
FROM snapshots
ANTI JOIN (SELECT * FROM snapshots WHERE date = DATE '2024-10-31') today USING (partnership_id)
WHERE date = DATE '2024-10-30'
QUALIFY place = max(place) OVER (PARTITION BY partnership_id)
