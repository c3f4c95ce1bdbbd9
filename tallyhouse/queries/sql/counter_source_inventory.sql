SELECT source,
  bool_or(kind IS NOT NULL) AS listed,
  count(entry) AS entries,
  count(DISTINCT clientAccount.tradeName) AS clients,
  min(ingestion_ts) AS first_seen,
  max(ingestion_ts) AS last_seen,
  min(entry.count) AS min_count,
  max(entry.count) AS max_count
FROM (SELECT *, entry.source FROM (SELECT *, unnest(counters) AS entry FROM status_snapshots))
FULL JOIN counter_sources USING (source)
WHERE source IS NOT NULL
GROUP BY source
