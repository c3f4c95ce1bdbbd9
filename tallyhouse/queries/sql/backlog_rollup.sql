SELECT date,
  coalesce(area, 'all') AS area,
  coalesce(source, 'all') AS source,
  sum(greatest(value, 0))::BIGINT AS total,
  count(DISTINCT client) AS clients,
  count(DISTINCT client) FILTER (value > 0) AS clients_with_work
FROM daily_values
WHERE kind = 'backlog'
GROUP BY date, ROLLUP (daily_values.area, daily_values.source)
