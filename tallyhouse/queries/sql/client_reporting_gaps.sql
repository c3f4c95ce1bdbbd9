WITH calendars AS (
  SELECT client,
    unnest(generate_series(min(date), DATE '2024-10-31', INTERVAL 1 DAY))::DATE AS date
  FROM client_days
  GROUP BY client
)
SELECT client,
  min(date) AS gap_start,
  max(date) AS gap_end,
  count(*)::INTEGER AS missing_days,
  max(date) = DATE '2024-10-31' AS still_missing
FROM (
  SELECT *, date - (row_number() OVER (PARTITION BY client ORDER BY date))::INTEGER AS gap
  FROM calendars
  ANTI JOIN client_days USING (client, date)
)
GROUP BY client, gap
