SELECT client, ingested_at, date, cells.*, 0 AS days_stale FROM valid WHERE opens
UNION ALL
SELECT client, ingested_at, date, cells.*, days_stale
FROM (
  SELECT * REPLACE (date + days_stale AS date)
  FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS days_stale FROM valid WHERE closes)
)
ANTI JOIN client_days USING (client, date)
WHERE date <= DATE '2024-10-31'
QUALIFY days_stale = min(days_stale) OVER (PARTITION BY client, date)
