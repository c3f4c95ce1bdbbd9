WITH RECURSIVE held AS (
  SELECT DISTINCT partnership_id,
    unnest(['name', 'tax id']) AS kind,
    unnest([clientAccount.tradeName, clientAccount.taxId]) AS value
  FROM status_snapshots
  WHERE partnership_id IS NOT NULL
),
telling AS (
  SELECT * FROM held WHERE value <> '' QUALIFY count(*) OVER (PARTITION BY kind, value) <= 10
),
reachable (partnership_id, other) AS (
  SELECT partnership_id, partnership_id FROM held
  UNION
  SELECT reachable.partnership_id, there.partnership_id
  FROM reachable
  JOIN telling here ON here.partnership_id = other
  JOIN telling there USING (kind, value)
)
SELECT partnership_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
