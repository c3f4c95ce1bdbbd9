SELECT
  coalesce(strftime(ingestion_ts AT TIME ZONE 'Europe/Madrid', '%Y%m%d'), 'unstamped')
    AS batch_date,
  count(*) - count(arrived_at) AS rows_before,
  count(arrived_at) AS rows_added,
  count(*) AS rows_after,
  count(arrived_at) > 0 AS rewritten
FROM (SELECT * FROM status_snapshots UNION ALL BY NAME SELECT * FROM incoming_snapshots)
GROUP BY ALL
