-- The terms that the other statements are written in. Each is run behind this WITH clause.
-- They say what a result is as plainly as they can, with no regard for speed.
WITH RECURSIVE

checked_responses AS (
  SELECT *,
    CASE
      WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
      WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
      WHEN coalesce(json_array_length(document, '$.partnerships'), 0) = 0 THEN 'no_partnerships'
    END AS reason,
    json_array_length(document, '$.partnerships')::BIGINT AS record_count,
    floor(epoch_us(fetched_at) / 1e6)::BIGINT AS batch_epoch,
    strftime(fetched_at AT TIME ZONE 'Europe/Madrid', '%Y%m%d') AS batch_date
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM status_responses)
),

batches AS (
  SELECT *, count(*) OVER (PARTITION BY firm_id, batch_epoch) - 1 AS replaced
  FROM checked_responses
  WHERE reason IS NULL
  QUALIFY row_number() OVER (
    PARTITION BY firm_id, batch_epoch ORDER BY fetched_at DESC, response_id DESC
  ) = 1
),

ingested AS (
  SELECT firm_id, fetched_at AS ingestion_ts, batch_date, batch_epoch, record.*
  FROM (
    SELECT *, unnest(from_json(document -> '$.partnerships', '[{
      "partnership_id": "BIGINT",
      "clientAccount": {"tradeName": "VARCHAR", "region": "VARCHAR"},
      "counters": [{"source": "VARCHAR", "count": "BIGINT"}],
      "active": "BOOLEAN", "monthly_fee": "DOUBLE", "note": "VARCHAR"
    }]')) AS record
    FROM batches
  )
),

-- The history with the arrivals merged in, each batch in its latest version.
merged AS (
  SELECT *
  FROM (SELECT * FROM status_snapshots UNION ALL BY NAME SELECT * FROM incoming_snapshots)
  QUALIFY firm_id IS NULL OR ingestion_ts IS NULL OR arrived_at IS NOT DISTINCT FROM
    max(arrived_at) OVER (PARTITION BY firm_id, floor(epoch_us(ingestion_ts) / 1e6))
),

-- Stamped snapshots of each origin. place is their rank in snapshot order, cells their counters.
stamped AS (
  SELECT origin, partnership_id, firm_id, counters, active, monthly_fee, note,
    CASE WHEN clientAccount IS NOT NULL THEN to_json({
      'tradeName': clientAccount.tradeName, 'taxId': clientAccount.taxId, 'plan': clientAccount.plan
    })::VARCHAR END AS client_account_json,
    clientAccount.tradeName AS client,
    clientAccount.taxId AS tax_id,
    ingestion_ts AS ingested_at,
    (ingestion_ts AT TIME ZONE 'UTC')::DATE AS date,
    row_number() OVER (
      ORDER BY
        ingestion_ts,
        list_transform(counters, lambda entry: (
          entry IS NOT NULL, entry.source IS NOT NULL, entry.source,
          entry.count IS NOT NULL, entry.count
        )) NULLS FIRST,
        clientAccount.tradeName NULLS FIRST,
        partnership_id NULLS FIRST, firm_id NULLS FIRST, client_account_json NULLS FIRST,
        active NULLS FIRST, monthly_fee NULLS FIRST, note NULLS FIRST
    ) AS place,
    (SELECT struct_pack(
      accounting_entries_review_pending :=
        max(entry.count) FILTER (entry.source = 'accounting_entries_review_pending'),
      accounting_assets_pending :=
        max(entry.count) FILTER (entry.source = 'accounting_assets_pending'),
      banking_reconcile_pending :=
        max(entry.count) FILTER (entry.source = 'banking_reconcile_pending'),
      banking_account_sync_error :=
        max(entry.count) FILTER (entry.source = 'banking_account_sync_error'),
      banking_account_sync_pending :=
        max(entry.count) FILTER (entry.source = 'banking_account_sync_pending'),
      contact_contact_new :=
        max(entry.count) FILTER (entry.source = 'contact_contact_new'),
      contact_pending_review :=
        max(entry.count) FILTER (entry.source = 'contact_pending_review'),
      invoicing_expense_pending :=
        max(entry.count) FILTER (entry.source = 'invoicing_expense_pending'),
      invoicing_inbox_new :=
        max(entry.count) FILTER (entry.source = 'invoicing_inbox_new'),
      invoicing_invoice_pending :=
        max(entry.count) FILTER (entry.source = 'invoicing_invoice_pending'),
      invoicing_scan_pending :=
        max(entry.count) FILTER (entry.source = 'invoicing_scan_pending'),
      invoicing_scan_accountant_consumed :=
        max(entry.count) FILTER (entry.source = 'invoicing_scan_accountant_consumed'),
      invoicing_purchase_count :=
        max(entry.count) FILTER (entry.source = 'invoicing_purchase_count')
    ) FROM unnest(counters) AS entries (entry)) AS cells
  FROM (
    SELECT 'history' AS origin, * FROM status_snapshots
    UNION ALL BY NAME SELECT 'merged' AS origin, * FROM merged
    UNION ALL BY NAME SELECT 'ingested' AS origin, * FROM ingested
  )
  WHERE ingestion_ts IS NOT NULL
),

-- Named, stamped snapshots, and whether each is the first or last of its client and day.
named AS (
  SELECT *, place = min(place) OVER day AS opens, place = max(place) OVER day AS closes
  FROM stamped
  WHERE client IS NOT NULL
  WINDOW day AS (PARTITION BY origin, client, date)
),

reports AS (
  SELECT origin, client, ingested_at, date, cells.* FROM named WHERE opens
  UNION ALL
  SELECT origin, client, ingested_at, date + 1, cells.*
  FROM named
  ANTI JOIN (SELECT * FROM named WHERE date = DATE '2024-10-31') today USING (origin, client)
  WHERE closes AND date = DATE '2024-10-30'
),

valid AS (SELECT * FROM named WHERE origin = 'history'),

client_days AS (SELECT DISTINCT client, date FROM valid),

listed_entries AS (
  SELECT origin, partnership_id, client, ingested_at, date, place, opens, closes,
    listed.*, entry.count AS value
  FROM (SELECT *, unnest(counters) AS entry FROM named)
  JOIN counter_sources listed ON listed.source = entry.source
  WHERE entry.count IS NOT NULL
),

snapshot_values AS (
  SELECT * EXCLUDE (value), max(value) AS value FROM listed_entries GROUP BY ALL
),

daily_values AS (
  SELECT client, date, source, area, kind, value
  FROM snapshot_values
  WHERE origin = 'history' AND opens
),

backlogs AS (
  SELECT valid.*, coalesce(work, 0) AS backlog
  FROM valid
  LEFT JOIN (
    SELECT place, sum(greatest(value, 0))::BIGINT AS work
    FROM snapshot_values
    WHERE kind = 'backlog'
    GROUP BY place
  ) USING (place)
),

readings AS (
  SELECT client, source, kind, ingested_at AS read_at, date, max(value) AS value
  FROM listed_entries
  WHERE origin = 'history'
  GROUP BY ALL
),

runs AS (
  SELECT *,
    (started_at AT TIME ZONE 'UTC')::DATE AS today,
    row_number() OVER (ORDER BY started_at, run_id) AS run_no
  FROM report_runs
)

