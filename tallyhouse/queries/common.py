"""Shared constants and helpers for the named queries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.text import format_json
from tallyhouse.operators.counters import normalize_counters
from tallyhouse.operators.snapshots import TRADE_NAME

# Default as-of date: the last day that a data folder's tables are assumed to cover.
TODAY = date(2024, 10, 31)

# The columns that identify a stored snapshot.
SNAPSHOT_SUMMARY = (
    "partnership_id",
    "firm_id",
    "trade_name",
    "counters_json",
    "ingestion_ts",
)

RECORD_FIELDS = (
    "partnership_id",
    "trade_name",
    "region",
    "active",
    "monthly_fee",
    "note",
    "counters_json",
)


def flatten_snapshots(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, deriving ``trade_name``, ``region`` and ``counters_json`` if requested."""
    derived = {
        "trade_name": col(TRADE_NAME),
        "region": col("clientAccount.region"),
        "counters_json": format_json(normalize_counters(snapshots)),
    }
    return snapshots.select(
        *(derived.get(name, col(name)).alias(name) for name in columns)
    )
