SELECT client, source,
  date_trunc('week', date)::DATE AS week_start,
  sum(greatest(step, 0))::BIGINT AS added,
  sum(greatest(-step, 0))::BIGINT AS cleared,
  arg_max(work, read_at) AS closing
FROM (
  SELECT *,
    greatest(value, 0) AS work,
    work - lag(work, 1, work) OVER (PARTITION BY client, source ORDER BY read_at) AS step
  FROM readings
  WHERE kind = 'backlog'
)
GROUP BY ALL
