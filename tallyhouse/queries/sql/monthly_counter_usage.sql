WITH totals AS (
  SELECT partnership_id, source, ingested_at, date, max(entry.count) AS value
  FROM (SELECT *, unnest(counters) AS entry FROM stamped WHERE origin = 'history')
  JOIN counter_sources ON source = entry.source
  WHERE partnership_id IS NOT NULL AND kind = 'total' AND entry.count >= 0
  GROUP BY ALL
)
SELECT partnership_id, source,
  date_trunc('month', date)::DATE AS month,
  sum(CASE WHEN value < previous THEN value ELSE value - previous END)::BIGINT AS used,
  count(*) FILTER (value < previous) AS restarts,
  arg_max(value, ingested_at) AS last_total
FROM (
  SELECT *,
    lag(value, 1, value) OVER (PARTITION BY partnership_id, source ORDER BY ingested_at) AS previous
  FROM totals
)
GROUP BY ALL
