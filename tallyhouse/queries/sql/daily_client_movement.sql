WITH calendar AS (
  SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
  FROM client_days
),
sightings AS (
  SELECT *
  FROM (SELECT *, date = min(date) OVER (PARTITION BY client) AS is_new FROM client_days)
  FULL JOIN (SELECT client, date + 1 AS date, true AS seen_before FROM client_days)
    USING (client, date)
)
SELECT date,
  count(is_new) AS active_clients,
  count(*) FILTER (is_new) AS new_clients,
  count(*) FILTER (NOT is_new AND seen_before IS NULL) AS returned_clients,
  count(*) FILTER (is_new IS NULL AND seen_before) AS dropped_clients
FROM calendar
LEFT JOIN sightings USING (date)
GROUP BY date
