SELECT clientAccount.tradeName AS trade_name, ingestion_ts,
  to_json(counters)::VARCHAR AS counters_json
FROM status_snapshots
WHERE trade_name IS NULL OR ingestion_ts IS NULL OR ingestion_ts >= '2024-10-01 00:00:00+00'
UNION ALL
SELECT DISTINCT client, ingested_at, to_json(counters)::VARCHAR
FROM valid
WHERE (opens OR closes) AND date < DATE '2024-10-01'
