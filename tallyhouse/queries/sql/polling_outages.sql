SELECT firm_id,
  first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
  min(fetched_at) AS started_at,
  max(fetched_at) AS last_failed_at,
  last(next_at ORDER BY fetched_at, response_id) AS recovered_at,
  count(*) AS failures
FROM (
  SELECT *,
    count(*) FILTER (reason IS NULL) OVER polls AS successes,
    lead(fetched_at) OVER polls AS next_at
  FROM checked_responses
  WINDOW polls AS (PARTITION BY firm_id ORDER BY fetched_at, response_id)
)
WHERE reason IS NOT NULL
GROUP BY firm_id, successes
HAVING failures >= 2
