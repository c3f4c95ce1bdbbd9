SELECT run_id, client, ingested_at, today AS date, cells.*
FROM valid
JOIN runs ON valid.date = today - 1
WHERE closes AND NOT EXISTS (
  SELECT 1
  FROM valid later
  WHERE later.client = valid.client AND later.date = today AND later.ingested_at <= started_at
)
