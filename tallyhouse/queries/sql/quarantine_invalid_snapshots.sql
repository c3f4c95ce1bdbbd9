SELECT partnership_id, firm_id,
  clientAccount.tradeName AS trade_name,
  ingestion_ts,
  to_json(counters)::VARCHAR AS counters_json,
  CASE
    WHEN clientAccount IS NULL THEN 'no_account'
    WHEN trade_name IS NULL THEN 'no_name'
    ELSE 'no_stamp'
  END AS reason
FROM status_snapshots
WHERE trade_name IS NULL OR ingestion_ts IS NULL
