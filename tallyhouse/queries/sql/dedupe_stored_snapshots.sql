SELECT partnership_id, firm_id,
  clientAccount.tradeName AS trade_name,
  to_json(counters)::VARCHAR AS counters_json,
  ingestion_ts, copies
FROM (SELECT *, count(*) AS copies FROM status_snapshots GROUP BY ALL)
