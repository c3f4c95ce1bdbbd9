SELECT firm_id, batch_epoch, response_id,
  record_count AS records_processed,
  format('status/{}/{}/{}_0.parquet', firm_id, batch_date, batch_epoch) AS file_path,
  replace(strftime(wall_clock, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
    || format('+{:02d}:00', date_diff('hour', fetched_at AT TIME ZONE 'UTC', wall_clock))
    AS batch_time,
  replaced
FROM (SELECT *, fetched_at AT TIME ZONE 'Europe/Madrid' AS wall_clock FROM batches)
