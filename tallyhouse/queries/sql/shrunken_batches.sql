SELECT *,
  max(partnerships) OVER (
    PARTITION BY firm_id ORDER BY ingestion_ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
  ) AS recent_peak
FROM (
  SELECT firm_id, ingestion_ts, count(DISTINCT partnership_id) AS partnerships
  FROM status_snapshots
  WHERE firm_id IS NOT NULL AND ingestion_ts IS NOT NULL
  GROUP BY ALL
)
QUALIFY 2 * partnerships < recent_peak
