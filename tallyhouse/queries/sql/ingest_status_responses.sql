SELECT firm_id, ingestion_ts, batch_date, batch_epoch, partnership_id,
  clientAccount.tradeName AS trade_name,
  clientAccount.region,
  active, monthly_fee, note,
  to_json(counters)::VARCHAR AS counters_json
FROM ingested
