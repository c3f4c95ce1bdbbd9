SELECT client, source, min(read_at) AS opened_at, closed_at, max(value) AS peak
FROM (
  SELECT *,
    min(read_at) FILTER (value < 50)
      OVER (PARTITION BY client, source ORDER BY read_at DESC) AS closed_at
  FROM readings
  WHERE kind = 'backlog'
)
WHERE value >= 100
GROUP BY client, source, closed_at
