"""Schema definitions. All fields are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Counter sources included in the daily report, in column order.
REPORT_SOURCES = (
    "accounting_entries_review_pending",
    "accounting_assets_pending",
    "banking_reconcile_pending",
    "banking_account_sync_error",
    "banking_account_sync_pending",
    "contact_contact_new",
    "contact_pending_review",
    "invoicing_expense_pending",
    "invoicing_inbox_new",
    "invoicing_invoice_pending",
    "invoicing_scan_pending",
    "invoicing_scan_accountant_consumed",
    "invoicing_purchase_count",
)

_TEXT = StringType()
_WHOLE = LongType()
_INSTANT = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


COUNTERS = ArrayType(_struct(source=_TEXT, count=_WHOLE))

# A single response record. The service may add fields at any time; only these have a fixed type.
RECORD = _struct(
    partnership_id=_WHOLE,
    clientAccount=_struct(tradeName=_TEXT, taxId=_TEXT, plan=_TEXT, region=_TEXT),
    counters=COUNTERS,
    active=BooleanType(),
    monthly_fee=DoubleType(),
    note=_TEXT,
)

# Variant column where ingestion stores a record's undeclared fields.
OTHER_KEYS = "other_keys"

# A stored record, including the firm that polled it and the poll timestamp.
SNAPSHOT = _struct(
    partnership_id=_WHOLE,
    firm_id=_WHOLE,
    clientAccount=_struct(tradeName=_TEXT, taxId=_TEXT, plan=_TEXT),
    counters=COUNTERS,
    active=BooleanType(),
    monthly_fee=DoubleType(),
    note=_TEXT,
    ingestion_ts=_INSTANT,
)

# The subset of snapshot fields read by the daily report.
REPORT_INPUT = _struct(
    clientAccount=_struct(tradeName=_TEXT), counters=COUNTERS, ingestion_ts=_INSTANT
)

# A snapshot delivered since the last compaction.
ARRIVAL = StructType([*SNAPSHOT, StructField("arrived_at", _INSTANT)])

RESPONSE = _struct(
    response_id=_WHOLE,
    firm_id=_WHOLE,
    fetched_at=_INSTANT,
    http_status=IntegerType(),
    body=_TEXT,
)

BUCKET_OBJECT = _struct(object_key=_TEXT, modified_at=_INSTANT, content=BinaryType())

COUNTER_SOURCE = _struct(source=_TEXT, area=_TEXT, kind=_TEXT)

REPORT_RUN = _struct(run_id=_WHOLE, started_at=_INSTANT, started_by=_TEXT)

INPUT_TABLES = {
    "status_snapshots": SNAPSHOT,
    "incoming_snapshots": ARRIVAL,
    "status_responses": RESPONSE,
    "lake_objects": BUCKET_OBJECT,
    "counter_sources": COUNTER_SOURCE,
    "report_runs": REPORT_RUN,
}
