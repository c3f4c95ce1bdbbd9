SELECT client, source,
  read_at AS valid_from,
  lead(read_at) OVER series AS valid_to,
  value,
  lead(position, 1, length + 1) OVER series - position AS readings
FROM (
  SELECT *,
    row_number() OVER series AS position,
    count(*) OVER (PARTITION BY client, source) AS length
  FROM readings
  WINDOW series AS (PARTITION BY client, source ORDER BY read_at)
  QUALIFY value IS DISTINCT FROM lag(value) OVER series
)
WINDOW series AS (PARTITION BY client, source ORDER BY read_at)
