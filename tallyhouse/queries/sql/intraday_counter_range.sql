SELECT client, date, source,
  arg_min(value, read_at) AS first_reading,
  arg_max(value, read_at) AS last_reading,
  min(value) AS low,
  max(value) AS high,
  first(read_at ORDER BY value DESC, read_at) AS high_at,
  count(*) AS readings
FROM readings
GROUP BY ALL
