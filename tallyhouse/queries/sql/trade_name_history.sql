SELECT partnership_id,
  (row_number() OVER in_order)::INTEGER AS version,
  trade_name,
  ingested_at AS valid_from,
  lead(ingested_at) OVER in_order AS valid_to
FROM (
  SELECT partnership_id, ingested_at, min(client) AS trade_name
  FROM valid
  WHERE partnership_id IS NOT NULL
  GROUP BY partnership_id, ingested_at
  QUALIFY trade_name IS DISTINCT FROM
    lag(trade_name) OVER (PARTITION BY partnership_id ORDER BY ingested_at)
)
WINDOW in_order AS (PARTITION BY partnership_id ORDER BY ingested_at)
