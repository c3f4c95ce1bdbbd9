WITH polls AS (
  SELECT firm_id, date, count(DISTINCT floor(epoch_us(ingested_at) / 1e6)) AS polls
  FROM stamped
  WHERE origin = 'history' AND firm_id IS NOT NULL AND date < DATE '2024-10-31'
  GROUP BY ALL
),
calendars AS (
  SELECT firm_id,
    quantile_disc(polls, 0.5) AS usual_polls,
    unnest(generate_series(min(date), DATE '2024-10-30', INTERVAL 1 DAY))::DATE AS date
  FROM polls
  GROUP BY firm_id
)
SELECT firm_id, date, coalesce(polls, 0) AS polls, usual_polls
FROM calendars
LEFT JOIN polls USING (firm_id, date)
WHERE coalesce(polls.polls, 0) < usual_polls
