SELECT coalesce(strftime(ingestion_ts AT TIME ZONE 'UTC', '%Y-%m-%d'), 'unstamped') AS day,
  count(*) AS snapshots,
  count(*) - count(DISTINCT snapshot) AS repeats,
  count(*) FILTER (clientAccount.tradeName IS NULL) AS unnamed,
  count(*) FILTER (coalesce(len(counters), 0) = 0) AS no_counters,
  count(*) FILTER (
    list_unique([entry.source FOR entry IN counters])
      < list_count([entry.source FOR entry IN counters])
  ) AS repeated_source,
  count(*) FILTER (
    list_bool_or([entry.source IS NULL OR entry.count IS NULL FOR entry IN counters])
  ) AS broken_entry,
  count(*) FILTER (list_bool_or([entry.count < 0 FOR entry IN counters])) AS negative_count
FROM status_snapshots snapshot
GROUP BY ALL
