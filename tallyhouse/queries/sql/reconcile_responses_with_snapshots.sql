SELECT firm_id, batch_epoch,
  record_count AS expected_rows,
  count(ingestion_ts) - count(arrived_at) AS stored_rows,
  count(arrived_at) AS incoming_rows,
  CASE
    WHEN stored_rows = 0 AND incoming_rows = 0 THEN 'lost'
    WHEN stored_rows = 0 THEN 'waiting'
    WHEN stored_rows < expected_rows THEN 'short'
    WHEN stored_rows > expected_rows THEN 'excess'
    ELSE 'complete'
  END AS verdict
FROM batches
LEFT JOIN (
  SELECT *, floor(epoch_us(ingestion_ts) / 1e6)::BIGINT AS batch_epoch
  FROM (SELECT * FROM status_snapshots UNION ALL BY NAME SELECT * FROM incoming_snapshots)
) USING (firm_id, batch_epoch)
GROUP BY firm_id, batch_epoch, record_count
