WITH openings AS (
  SELECT *
  FROM stamped
  WHERE origin = 'history' AND firm_id IS NOT NULL AND partnership_id IS NOT NULL
  QUALIFY place = min(place) OVER (PARTITION BY firm_id, partnership_id, date)
),
queues AS (
  SELECT place, greatest(max(entry.count), 0) AS work
  FROM (SELECT place, unnest(counters) AS entry FROM openings)
  JOIN counter_sources ON source = entry.source AND kind = 'backlog'
  GROUP BY place, source
)
SELECT firm_id, date,
  count(*) AS partnerships,
  count(*) FILTER (work > 0) AS partnerships_with_work,
  coalesce(sum(work), 0)::BIGINT AS backlog,
  coalesce(max(work), 0)::BIGINT AS largest_backlog
FROM openings
LEFT JOIN (SELECT place, sum(work) AS work FROM queues GROUP BY place) USING (place)
GROUP BY firm_id, date
