WITH seen AS (
  SELECT run_no, today, client, date, min(ingested_at) AS first_at, max(ingested_at) AS last_at
  FROM valid
  JOIN runs ON ingested_at <= started_at
  GROUP BY ALL
),
entries AS (
  SELECT run_no, client, date, first_at AS ingested_at FROM seen
  UNION ALL
  SELECT run_no, client, today, last_at
  FROM seen
  ANTI JOIN (SELECT * FROM seen WHERE date = today) present USING (run_no, client)
  WHERE date = today - 1
)
SELECT run_id, client, date,
  CASE
    WHEN old_ingested_at IS NULL THEN 'insert'
    WHEN new_ingested_at IS NULL THEN 'delete'
    ELSE 'update'
  END AS change,
  old_ingested_at, new_ingested_at
FROM (SELECT run_no + 1 AS run_no, client, date, ingested_at AS old_ingested_at FROM entries)
FULL JOIN (SELECT run_no, client, date, ingested_at AS new_ingested_at FROM entries)
  USING (run_no, client, date)
JOIN runs USING (run_no)
WHERE old_ingested_at IS DISTINCT FROM new_ingested_at
