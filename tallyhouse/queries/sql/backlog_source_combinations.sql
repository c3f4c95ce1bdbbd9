WITH RECURSIVE long_queues AS (
  SELECT * FROM daily_values WHERE kind = 'backlog' AND value >= 20
),
queue_sets (client, date, members) AS (
  SELECT client, date, [source] FROM long_queues
  UNION ALL
  SELECT client, date, list_append(members, source)
  FROM queue_sets
  JOIN long_queues USING (client, date)
  WHERE source > members[-1]
)
SELECT array_to_string(members, ',') AS sources,
  len(members)::INTEGER AS set_size,
  count(*) AS client_days,
  count(*) / (SELECT count(*) FROM client_days) AS support
FROM queue_sets
GROUP BY members
HAVING 20 * count(*) >= (SELECT count(*) FROM client_days)
