SELECT partnership_id, firm_id,
  clientAccount.tradeName AS trade_name,
  to_json(counters)::VARCHAR AS counters_json,
  ingestion_ts
FROM (SELECT * EXCLUDE (arrived_at) FROM incoming_snapshots EXCEPT SELECT * FROM status_snapshots)
