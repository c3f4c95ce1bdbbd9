SELECT window_start,
  window_start + INTERVAL 3 HOUR AS window_end,
  count(*) AS responses,
  count(reason) AS rejected,
  coalesce(sum(record_count) FILTER (reason IS NULL), 0)::BIGINT AS records,
  rejected / responses AS failure_rate
FROM (
  SELECT *, to_timestamp((floor(batch_epoch / 3600) - unnest([0, 1, 2])) * 3600) AS window_start
  FROM checked_responses
)
GROUP BY window_start
