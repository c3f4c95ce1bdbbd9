SELECT partnership_id, firm_id,
  clientAccount.tradeName AS trade_name,
  to_json(counters)::VARCHAR AS counters_json,
  ingestion_ts, arrived_at
FROM merged
