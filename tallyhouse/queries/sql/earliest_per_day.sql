SELECT client, ingested_at, date, to_json(counters)::VARCHAR AS counters_json, partnership_id,
  firm_id, client_account_json, active, monthly_fee, note
FROM valid
WHERE opens
