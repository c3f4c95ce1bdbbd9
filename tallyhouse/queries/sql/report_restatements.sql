SELECT client, date, source,
  max(value) FILTER (origin = 'history') AS old_value,
  max(value) FILTER (origin = 'merged') AS new_value
FROM snapshot_values
WHERE opens
GROUP BY client, date, source
HAVING old_value IS DISTINCT FROM new_value
