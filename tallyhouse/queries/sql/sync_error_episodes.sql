SELECT client,
  min(read_at) AS started_at,
  max(read_at) AS last_error_at,
  last(next_at ORDER BY read_at) AS resolved_at,
  count(*) AS readings,
  max(value) AS peak
FROM (
  SELECT *, count(*) FILTER (value <= 0) OVER series AS fixes, lead(read_at) OVER series AS next_at
  FROM readings
  WHERE source = 'banking_account_sync_error'
  WINDOW series AS (PARTITION BY client ORDER BY read_at)
)
WHERE value > 0
GROUP BY client, fixes
