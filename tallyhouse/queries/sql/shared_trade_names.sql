SELECT client,
  count(DISTINCT partnership_id) AS partnerships,
  count(DISTINCT firm_id) AS firms,
  count(DISTINCT tax_id) AS tax_ids,
  count(DISTINCT date) FILTER (holders >= 2) AS clash_days
FROM (
  SELECT *, count(DISTINCT partnership_id) OVER (PARTITION BY client, date) AS holders
  FROM valid
  WHERE partnership_id IS NOT NULL
)
GROUP BY client
HAVING partnerships >= 2
