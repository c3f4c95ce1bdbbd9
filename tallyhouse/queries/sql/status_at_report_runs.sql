SELECT run_id, client, ingested_at, backlog,
  (epoch_us(started_at) - epoch_us(ingested_at)) // 1000000 AS age_seconds
FROM backlogs
JOIN runs ON ingested_at BETWEEN started_at - INTERVAL 72 HOUR AND started_at
QUALIFY place = max(place) OVER (PARTITION BY run_id, client)
