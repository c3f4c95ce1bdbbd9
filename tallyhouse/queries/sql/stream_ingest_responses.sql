SELECT firm_id, batch_epoch, batch_date, ingestion_ts,
  count(*) AS records,
  sum(coalesce(len(counters), 0))::BIGINT AS counter_entries
FROM ingested
GROUP BY ALL
