SELECT client, date,
  count(*) AS partnerships,
  reported.backlog AS shown,
  (sum(own.backlog) - CASE
    WHEN bool_or(own.ingested_at = reported.ingested_at
      AND own.counters IS NOT DISTINCT FROM reported.counters)
    THEN shown ELSE 0
  END)::BIGINT AS hidden
FROM (
  SELECT *
  FROM backlogs
  WHERE partnership_id IS NOT NULL
  QUALIFY place = min(place) OVER (PARTITION BY client, date, partnership_id)
) own
JOIN (SELECT * FROM backlogs WHERE opens) reported USING (client, date)
GROUP BY client, date, shown
HAVING partnerships > 1
