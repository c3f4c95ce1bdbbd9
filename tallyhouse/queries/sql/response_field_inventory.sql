WITH RECURSIVE walk (response_id, fetched_at, path, value) AS (
  SELECT response_id, fetched_at, '', record
  FROM (
    SELECT *, unnest(document -> '$.partnerships[*]') AS record
    FROM checked_responses
    WHERE reason IS NULL
  )
  WHERE json_type(record) = 'OBJECT'
  UNION ALL
  SELECT response_id, fetched_at,
    path || coalesce('.' || unnest(json_keys(value)), '[]'),
    unnest(CASE WHEN json_type(value) = 'OBJECT' THEN value -> '$.*' ELSE value -> '$[*]' END)
  FROM walk
  WHERE json_type(value) IN ('OBJECT', 'ARRAY')
)
SELECT path[2:] AS field,
  CASE
    WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    WHEN json_type(value) = 'VARCHAR' THEN 'string'
    ELSE lower(json_type(value))
  END AS json_type,
  count(*) AS occurrences,
  count(DISTINCT response_id) AS responses,
  min(fetched_at) AS first_seen,
  max(fetched_at) AS last_seen
FROM walk
WHERE path <> ''
GROUP BY ALL
