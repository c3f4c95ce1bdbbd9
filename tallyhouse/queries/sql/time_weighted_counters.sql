WITH spans AS (
  SELECT client, source, date, greatest(value, 0) AS value,
    read_at AT TIME ZONE 'UTC' AS held_from,
    least(
      lead(read_at) OVER (PARTITION BY client, source ORDER BY read_at), read_at + INTERVAL 24 HOUR
    ) AT TIME ZONE 'UTC' AS held_until
  FROM readings
),
parts AS (
  SELECT *,
    epoch_us(least(held_until, date + 1)) - epoch_us(greatest(held_from, date)) AS micros
  FROM (SELECT * REPLACE (unnest([date, date + 1]) AS date) FROM spans)
)
SELECT client, date, source,
  sum(micros)::BIGINT AS covered_micros,
  sum(value::HUGEINT * micros) / sum(micros) AS mean_value
FROM parts
WHERE micros > 0
GROUP BY ALL
