"""Batch keys and partitioning. A batch is the data one firm fetched in one epoch second."""

from collections.abc import Collection
from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    replace,
    unix_seconds,
)

from tallyhouse.functions.instants import LAKE_ZONE, UTC, to_local_date, is_on_days

UNSTAMPED = "unstamped"


def batch_epoch(ts: Column | str) -> Column:
    """Convert a timestamp to Unix seconds, dropping the fractional part."""
    return unix_seconds(ts)


def batch_date(ts: Column | str) -> Column:
    """Return a batch's partition value: its Madrid date as yyyyMMdd, or ``unstamped`` if null."""
    date_str = replace(to_local_date(ts, LAKE_ZONE).cast("string"), lit("-"), lit(""))
    return coalesce(date_str, lit(UNSTAMPED))


def in_batch_dates(ts_col: str, partitions: Collection[str]) -> Column:
    """Check whether a timestamp belongs to one of ``partitions``, allowing predicate pushdown."""
    days = [
        date.fromisoformat(partition)
        for partition in partitions
        if partition != UNSTAMPED
    ]
    date_filter = is_on_days(ts_col, days, LAKE_ZONE)
    return (
        date_filter | col(ts_col).isNull() if UNSTAMPED in partitions else date_filter
    )


def filter_snapshots_by_days(
    snapshots: DataFrame, days: Collection[date], zone: str = UTC
) -> DataFrame:
    """Return the snapshots ingested on ``days``, pruning ``batch_date`` partitions if present."""
    filtered_df = snapshots.filter(is_on_days("ingestion_ts", days, zone))
    if "batch_date" not in snapshots.columns:
        return filtered_df
    day_bounds = (
        datetime.combine(day, t, ZoneInfo(zone))
        for day in days
        for t in (time.min, time.max)
    )
    partitions = {
        f"{bound.astimezone(ZoneInfo(LAKE_ZONE)):%Y%m%d}" for bound in day_bounds
    }
    return filtered_df.filter(col("batch_date").isin(*partitions))


def batch_key_suffix(ts: Column | str) -> Column:
    """Return the suffix of a batch's object key: ``/<yyyyMMdd>/<epoch>_0.parquet``."""
    return format_string("/%s/%s_0.parquet", batch_date(ts), batch_epoch(ts))


def batch_key(folder: str, firm_id: Column | str, ts: Column | str) -> Column:
    """Return a batch's object key: ``<folder>/<firm>/<yyyyMMdd>/<epoch>_0.parquet``."""
    return format_string("%s/%s%s", lit(folder), firm_id, batch_key_suffix(ts))
