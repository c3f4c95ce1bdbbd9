"""Select the snapshots that represent each day.

Snapshots are ordered by timestamp and then element-wise by their counters, so the result is
deterministic when accounts share a name and a timestamp. Each selection is the minimum or maximum
of a struct. Spark partially aggregates it before the shuffle, so even a heavily skewed name
shuffles only one row per task and day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions.instants import ONE_DAY, UTC, to_local_date
from tallyhouse.operators.counters import normalize_counters

TRADE_NAME = "clientAccount.tradeName"
CLIENT_KEY = ("client",)
CLIENT_DAY_KEY = ("client", "date")


def filter_valid_snapshots(
    snapshots: DataFrame,
    key_cols: Sequence[str] = CLIENT_KEY,
    zone: str = UTC,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Keep the snapshots whose timestamp and ``key_cols`` are non-null.

    Returns ``client``, ``ingested_at``, ``date`` and ``counters``, after any other key columns and
    before those in ``keep``. Client names are not normalized, and an empty string is a valid name.
    """
    df = snapshots.select(
        *(name for name in key_cols if name != "client"),
        col(TRADE_NAME).alias("client"),
        col("ingestion_ts").alias("ingested_at"),
        to_local_date("ingestion_ts", zone).alias("date"),
        normalize_counters(snapshots),
        *keep,
    )
    for name in (*key_cols, "ingested_at"):
        df = df.filter(col(name).isNotNull())
    return df


def snapshot_sort_key(*tiebreakers: Column | str) -> Column:
    """Return a struct that orders valid snapshots by timestamp, counters and ``tiebreakers``."""
    return struct("ingested_at", "counters", *tiebreakers)


def first_snapshots(
    valid: DataFrame, group: Sequence[str] = CLIENT_DAY_KEY
) -> DataFrame:
    """Return the earliest row per group; by default, each client's daily opening snapshot."""
    return _select_one_per_group(
        valid, group, F.min(_full_row_sort_key(valid, group)), valid.columns
    )


def last_snapshots(
    valid: DataFrame, group: Sequence[str] = CLIENT_DAY_KEY
) -> DataFrame:
    """Return the latest row per group; by default, each client's daily closing snapshot."""
    return _select_one_per_group(
        valid, group, F.max(_full_row_sort_key(valid, group)), valid.columns
    )


def carry_forward_snapshots(valid: DataFrame, today: date) -> DataFrame:
    """Return yesterday's closing snapshot, dated today, for each client with no snapshot today."""
    closing_snapshots = last_snapshots(
        valid.filter(col("date") == today - ONE_DAY), CLIENT_KEY
    )
    clients_today = valid.filter(col("date") == today).select("client").distinct()
    return closing_snapshots.join(clients_today, "client", "left_anti").withColumn(
        "date", lit(today)
    )


def select_report_snapshots(
    valid: DataFrame, today: date, key_cols: Sequence[str] = CLIENT_KEY
) -> DataFrame:
    """Union ``first_snapshots`` and ``carry_forward_snapshots`` using one scan and one shuffle.

    Yesterday's snapshots are also added to today's group as a fallback, used only if that group
    has no snapshot from today.
    """
    group = (*key_cols, "date")
    sort_key = _full_row_sort_key(valid, group)
    report_dates = when(col("date") == today - ONE_DAY, array("date", lit(today)))
    candidates = valid.select(
        *(name for name in valid.columns if name != "date"),
        posexplode(report_dates.otherwise(array("date"))).alias("days_stale", "date"),
    )
    opening = F.min(when(col("days_stale") == 0, sort_key))
    fallback = F.max(when(col("days_stale") == 1, sort_key))
    return _select_one_per_group(
        candidates, group, coalesce(opening, fallback), valid.columns
    )


def get_daily_open_close(valid: DataFrame) -> DataFrame:
    """Return the opening and closing counters for each client and day with snapshots.

    ``opening`` and ``closing`` are the counters of the first and last snapshot, taken at
    ``opened_at`` and ``closed_at``. Spark prunes the columns that the caller does not use.
    """
    return valid.groupBy(*CLIENT_DAY_KEY).agg(
        F.min("ingested_at").alias("opened_at"),
        F.max("ingested_at").alias("closed_at"),
        F.min(snapshot_sort_key())["counters"].alias("opening"),
        F.max(snapshot_sort_key())["counters"].alias("closing"),
    )


def with_adjacent_days(client_days: DataFrame) -> DataFrame:
    """Add ``previous_date``, ``next_date`` and ``next_opened_at`` to ``get_daily_open_close`` rows.

    The window has one row per calendar day, regardless of how many snapshots a client has.
    """
    window = Window.partitionBy("client").orderBy("date")
    return client_days.withColumns(
        {
            "previous_date": lag("date").over(window),
            "next_date": lead("date").over(window),
            "next_opened_at": lead("opened_at").over(window),
        }
    )


def _full_row_sort_key(valid: DataFrame, group: Sequence[str]) -> Column:
    excluded_cols = {"ingested_at", "counters", *group}
    return snapshot_sort_key(
        *(name for name in valid.columns if name not in excluded_cols)
    )


def _select_one_per_group(
    df: DataFrame, group: Sequence[str], agg_expr: Column, columns: Sequence[str]
) -> DataFrame:
    aggregated = df.groupBy(*group).agg(agg_expr.alias("chosen"))
    return aggregated.select(*group, "chosen.*").select(*columns)
