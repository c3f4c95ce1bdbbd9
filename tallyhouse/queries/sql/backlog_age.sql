SELECT client, source,
  arg_max(reading, read_at) AS value,
  max(read_at) AS last_seen,
  last_clear_at,
  min(read_at) AS open_since,
  (max(date) - min(date))::INTEGER AS age_days
FROM (
  SELECT * RENAME (value AS reading),
    max(read_at) FILTER (value <= 0) OVER (PARTITION BY client, source) AS last_clear_at
  FROM readings
  WHERE kind = 'backlog' AND date <= DATE '2024-10-31'
)
WHERE last_clear_at IS NULL OR read_at > last_clear_at
GROUP BY client, source, last_clear_at
