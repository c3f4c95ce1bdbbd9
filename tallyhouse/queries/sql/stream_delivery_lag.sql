SELECT response_id, arrived_at, firm_id,
  count(*) AS delivered_rows,
  floor((epoch_us(arrived_at) - epoch_us(fetched_at)) / 1e6)::BIGINT AS lag_seconds
FROM checked_responses
JOIN incoming_snapshots USING (firm_id)
WHERE reason IS NULL AND batch_epoch = floor(epoch_us(ingestion_ts) / 1e6)
GROUP BY ALL
