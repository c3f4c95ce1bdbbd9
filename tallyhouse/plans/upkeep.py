"""Validate, deduplicate and downsample the history. Each job returns full rows, ready to publish."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    parse_json,
    struct,
    to_json,
    when,
)

from tallyhouse.drift import column_named
from tallyhouse.functions.instants import to_local_date, start_of_day
from tallyhouse.operators.copies import split_duplicate_candidates
from tallyhouse.operators.counters import normalize_counters
from tallyhouse.operators.groups import aggregate_by_group
from tallyhouse.operators.snapshots import TRADE_NAME

# How long every snapshot is retained before the history is downsampled.
FULL_DETAIL_RETENTION = timedelta(days=30)


def find_invalid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the invalid rows that the report drops, with a ``reason`` column."""
    reason = (
        when(col("clientAccount").isNull(), "no_account")
        .when(col(TRADE_NAME).isNull(), "no_name")
        .otherwise("no_stamp")
    )
    return snapshots.filter(~_is_valid()).withColumn("reason", reason)


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate rows, counting occurrences in ``copies``. Existing counts are summed."""
    weight = coalesce("copies", lit(1)) if "copies" in snapshots.columns else lit(1)
    key_cols = [name for name in snapshots.columns if name != "copies"]
    # Variants are not comparable, so compare their JSON, which has a deterministic key order.
    variant_cols = [name for name, dtype in snapshots.dtypes if dtype == "variant"]
    comparable = snapshots.withColumns(
        {name: to_json(column_named(name)) for name in variant_cols}
    )
    unique, candidates = split_duplicate_candidates(comparable, key_cols)
    columns = [column_named(name) for name in key_cols]
    merged = candidates.groupBy(*columns).agg(F.sum(weight).alias("copies"))
    deduplicated = merged.union(unique.select(*columns, weight))
    return deduplicated.withColumns(
        {name: parse_json(column_named(name)) for name in variant_cols}
    )


def downsample_snapshots(snapshots: DataFrame, keep_from: date) -> DataFrame:
    """Before the UTC day ``keep_from``, keep only each client's first and last row of each day.

    The opening and closing reports read only those rows, so neither changes. Rows with a null
    name or timestamp are always kept.
    """
    should_downsample = _is_valid() & (col("ingestion_ts") < start_of_day(keep_from))
    sort_key = struct("ingestion_ts", normalize_counters(snapshots))
    row = struct(*map(column_named, snapshots.columns))
    group_keys = {"_client": col(TRADE_NAME), "_date": to_local_date("ingestion_ts")}

    def get_first_and_last(df: DataFrame) -> DataFrame:
        by_day = df.groupBy(*group_keys)
        return by_day.agg(
            min_by(row, sort_key).alias("first"), max_by(row, sort_key).alias("last")
        )

    client_days = aggregate_by_group(
        snapshots.filter(should_downsample).withColumns(group_keys),
        list(group_keys),
        get_first_and_last,
    )
    first, last = (
        struct(f"{name}.ingestion_ts", f"{name}.counters") for name in ("first", "last")
    )
    boundary_rows = when(first == last, array("first")).otherwise(
        array("first", "last")
    )
    return snapshots.filter(~should_downsample).union(
        client_days.select(inline(boundary_rows))
    )


def _is_valid() -> Column:
    return col(TRADE_NAME).isNotNull() & col("ingestion_ts").isNotNull()
