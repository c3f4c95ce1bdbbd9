"""Incrementally merge late, duplicate and corrected batches into stored tables.

Each job reads and writes only the date partitions affected by the arrivals.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tallyhouse.drift import union_widened
from tallyhouse.functions.batches import batch_date, filter_snapshots_by_days
from tallyhouse.functions.instants import ONE_DAY, to_local_date
from tallyhouse.operators.counters import stack_values, with_values
from tallyhouse.operators.deliveries import (
    mark_superseded,
    merge_deliveries,
    exclude_deliveries,
)
from tallyhouse.operators.snapshots import (
    CLIENT_DAY_KEY,
    snapshot_sort_key,
    filter_valid_snapshots,
)
from tallyhouse.plans.ingest import open_lake
from tallyhouse.plans.report import ReportOptions, daily_report
from tallyhouse.sinks.table import Table, collect_partition_values


def publish_snapshots_by_day(snapshots: DataFrame, path: str) -> Table:
    """Publish snapshots partitioned by Madrid date, the layout that arrivals are merged into."""
    table = open_lake(snapshots.sparkSession, path)
    table.replace(_with_batch_date(snapshots))
    return table


def upsert_batches(arrivals: DataFrame, table: Table) -> None:
    """Upsert deliveries into a date-partitioned table; a batch's latest version fully replaces it.

    The table stores ``arrived_at``, so the upsert is idempotent and independent of delivery order.
    """
    arrivals = _with_batch_date(arrivals)
    affected_dates = collect_partition_values(arrivals, "batch_date")
    stored = table.read(affected_dates) if table.exists else arrivals.limit(0)
    table.update(merge_deliveries(stored, arrivals), replacing=affected_dates)


def append_arrivals(arrivals: DataFrame, table: Table) -> DataFrame:
    """Append the deliveries missing from a date-partitioned table, keeping all existing rows.

    Partitions that gain rows are compacted into a few files. Returns row counts per date.
    """
    arrivals = _with_batch_date(arrivals)
    before = table.read()
    added = exclude_deliveries(
        arrivals, table.read(collect_partition_values(arrivals, "batch_date"))
    )
    if affected_dates := collect_partition_values(added, "batch_date"):
        table.update(
            union_widened(table.read(affected_dates), added), replacing=affected_dates
        )

    stages = {"rows_before": before, "rows_added": added, "rows_after": table.read()}
    tagged = [
        df.select("batch_date", lit(name).alias("stage")) for name, df in stages.items()
    ]
    count_exprs = [count_if(col("stage") == name).alias(name) for name in stages]
    daily_counts = (
        reduce(DataFrame.union, tagged).groupBy("batch_date").agg(*count_exprs)
    )
    return daily_counts.withColumn("rewritten", col("rows_added") > 0)


def publish_report_by_date(
    snapshots: DataFrame, path: str, options: ReportOptions
) -> Table:
    """Publish the daily report partitioned by date, ready for ``refresh_report``."""
    table = Table(snapshots.sparkSession, path, partition_by="date")
    table.notes.update(today=str(options.today), layout=options.layout)
    table.replace(daily_report(snapshots, options))
    return table


def refresh_report(
    snapshots: DataFrame, arrivals: DataFrame, table: Table, options: ReportOptions
) -> None:
    """Incrementally refresh the report to match a full rebuild from ``snapshots`` and all arrivals.

    Applied deliveries are stored alongside the report, so they may arrive in separate runs, out of
    order or more than once. Only affected dates are rebuilt: those with arrivals, today if yesterday
    has any, and, after a date rollover, the date that holds the stale carried-forward rows.
    """
    table.require_note("layout", options.layout)
    arrivals_table = open_lake(table.spark, f"{table.path}/_arrivals")
    upsert_batches(arrivals, arrivals_table)

    today = options.today
    yesterday = options.today - ONE_DAY
    affected_dates = collect_partition_values(
        arrivals, to_local_date("ingestion_ts", options.zone)
    )
    stored_today = date.fromisoformat(table.notes["today"])
    if yesterday in affected_dates or stored_today != today:
        affected_dates |= {stored_today, today}
    input_dates = (
        affected_dates | {yesterday} if today in affected_dates else affected_dates
    )
    stored, deliveries = (
        filter_snapshots_by_days(df, input_dates, options.zone)
        for df in (snapshots, arrivals_table.read())
    )
    merged = merge_deliveries(stored, deliveries)
    table.notes["today"] = str(today)
    table.update(
        daily_report(merged, options).filter(col("date").isin(*affected_dates)),
        replacing=affected_dates,
    )


def find_restated_values(
    snapshots: DataFrame, arrivals: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Return the old and new daily values that differ once ``arrivals`` are merged in.

    One aggregation computes the old and new opening counters per client and day, and only those
    that differ are unpivoted.
    """
    affected_dates = collect_partition_values(arrivals, to_local_date("ingestion_ts"))
    stored = filter_snapshots_by_days(snapshots, affected_dates).withColumn(
        "stored", lit(True)
    )
    new_arrivals = exclude_deliveries(arrivals, stored).withColumn("stored", lit(False))
    changed_openings = (
        filter_valid_snapshots(
            mark_superseded(stored, new_arrivals), keep=("stored", "superseded")
        )
        .groupBy(*CLIENT_DAY_KEY)
        .agg(
            F.min(when(col("stored"), snapshot_sort_key()))["counters"].alias("old"),
            F.min(when(~col("superseded"), snapshot_sort_key()))["counters"].alias(
                "counters"
            ),
        )
        .filter(~col("old").eqNullSafe(col("counters")))
    )
    values = with_values(
        with_values(changed_openings, sources), sources, "old", "old_value"
    )
    return (
        stack_values(values, sources, "old_value", keep_nulls=True)
        .filter(~col("old_value").eqNullSafe(col("value")))
        .select(*CLIENT_DAY_KEY, "source", "old_value", col("value").alias("new_value"))
    )


def _with_batch_date(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("batch_date", batch_date("ingestion_ts"))
