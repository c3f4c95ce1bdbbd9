SELECT client, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen, count(*) AS snapshots
FROM (
  SELECT *,
    count(*) FILTER (ingested_at > previous_at + INTERVAL 36 HOUR)
      OVER (PARTITION BY client ORDER BY place) AS spell
  FROM (
    SELECT *, lag(ingested_at) OVER (PARTITION BY client ORDER BY place) AS previous_at FROM valid
  )
)
GROUP BY client, spell
