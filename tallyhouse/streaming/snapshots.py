"""Streaming jobs over snapshots: daily openings, current status, deduplication and presence sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.drift import conform_to_schema
from tallyhouse.functions.batches import batch_date, in_batch_dates
from tallyhouse.functions.instants import (
    ONE_DAY,
    to_local_date,
    add_duration,
    week_start,
)
from tallyhouse.operators.snapshots import (
    CLIENT_KEY,
    CLIENT_DAY_KEY,
    first_snapshots,
    snapshot_sort_key,
    filter_valid_snapshots,
)
from tallyhouse.plans.report import ReportOptions, with_counter_columns
from tallyhouse.session import cached, staged
from tallyhouse.sinks.table import Table, collect_partition_values
from tallyhouse.streaming.runner import build_table_writer, upsert_into_table

# The current status table is hash-partitioned by client into this many shards.
_NUM_SHARDS = 16

_SESSION_KEY = ("client", "first_seen")


def stream_daily_openings(
    snapshots: DataFrame, path: str, options: ReportOptions
) -> DataStreamWriter:
    """Upsert each client's daily opening counters, correcting them if an earlier snapshot arrives late.

    The table also stores each opening's ``entries`` to break ties with later arrivals. Only new or
    changed openings are written.
    """

    def to_report_rows(openings: DataFrame) -> DataFrame:
        return with_counter_columns(
            openings.withColumn("entries", col("counters")), options
        )

    def upsert_openings(valid_df: DataFrame, table: Table) -> None:
        table.require_note("layout", options.layout)
        openings = first_snapshots(valid_df)
        if not table.exists:
            table.upsert(to_report_rows(openings), CLIENT_DAY_KEY)
            return
        batch_keys = valid_df.select(*CLIENT_DAY_KEY).distinct()
        existing_df = table.read(
            collect_partition_values(valid_df, "date"), among=batch_keys
        ).select(
            *CLIENT_DAY_KEY,
            struct("ingested_at", col("entries").alias("counters")).alias("stored"),
        )
        is_new_or_earlier = col("stored").isNull() | (
            snapshot_sort_key() < col("stored")
        )
        changed_df = openings.join(existing_df, list(CLIENT_DAY_KEY), "left").filter(
            is_new_or_earlier
        )
        table.upsert(
            to_report_rows(changed_df.select(*valid_df.columns)), CLIENT_DAY_KEY
        )

    return build_table_writer(
        filter_valid_snapshots(snapshots, zone=options.zone),
        path,
        "date",
        upsert_openings,
    )


def current_status(
    snapshots: DataFrame, path: str, options: ReportOptions
) -> DataStreamWriter:
    """Upsert one row per client with its latest counters. Older snapshots never overwrite them."""
    latest_df = (
        filter_valid_snapshots(snapshots)
        .groupBy("client")
        .agg(
            F.max(snapshot_sort_key()).alias("latest"),
            F.min("ingested_at").alias("first_seen"),
            count("*").alias("snapshots"),
        )
        .select(
            "client", "latest.ingested_at", "first_seen", "snapshots", "latest.counters"
        )
    )
    shard = pmod(xxhash64("client"), lit(_NUM_SHARDS))
    status_df = with_counter_columns(latest_df, options).withColumn("shard", shard)
    return upsert_into_table(status_df, path, "shard", CLIENT_KEY)


def stream_deduplicated_snapshots(
    incoming_df: DataFrame, history_df: DataFrame, path: str
) -> DataStreamWriter:
    """Append full incoming snapshot rows, deduplicated against ``history_df`` and earlier output.

    Duplicates share an ingestion timestamp, so only the dates in the micro-batch are read, and only
    existing rows with a matching timestamp are compared on all columns.
    """

    def append_new_rows(batch_df: DataFrame, table: Table) -> None:
        snapshots = batch_df.drop("arrived_at")
        timestamps = snapshots.select(col("ingestion_ts").alias("stamp")).distinct()
        with staged(table.spark, timestamps) as timestamps:
            dates = collect_partition_values(timestamps, batch_date("stamp"))
            existing_df = conform_to_schema(
                history_df.filter(in_batch_dates("ingestion_ts", dates)),
                snapshots.schema,
            )
            if table.exists:
                existing_df = existing_df.union(
                    conform_to_schema(table.read(dates), snapshots.schema)
                )
            candidates_df = existing_df.join(
                timestamps,
                col("ingestion_ts").eqNullSafe(timestamps.stamp),
                "left_semi",
            )
            new_df = snapshots.distinct().subtract(candidates_df.distinct())
            table.update(new_df.withColumn("batch_date", batch_date("ingestion_ts")))

    return build_table_writer(incoming_df, path, "batch_date", append_new_rows)


def stream_presence_sessions(
    snapshots: DataFrame, path: str, max_gap: timedelta = timedelta(hours=36)
) -> DataStreamWriter:
    """Sessionize each client's snapshots, starting a new session after a gap longer than ``max_gap``.

    A late snapshot that bridges two sessions merges them. Snapshots from the same day always share
    a session, so they are pre-aggregated by client and day before the shuffle by client.
    Sessions are partitioned by end week, and partitions too old for a micro-batch to affect are pruned.
    Only clients in the micro-batch have their sessions recomputed, and only changes are written.
    """
    if max_gap < ONE_DAY:
        raise ValueError("The gap that ends a spell must be at least a day.")

    def upsert_sessions(batch_df: DataFrame, table: Table) -> None:
        daily_df = batch_df.groupBy(*CLIENT_DAY_KEY).agg(
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
            count("*").alias("snapshots"),
        )
        if not table.exists:
            table.upsert(_merge_sessions(daily_df, max_gap), _SESSION_KEY)
            return
        with cached(daily_df.drop("date")) as intervals:
            first_week_expr = week_start(
                to_local_date(add_duration(F.min("first_seen"), -max_gap))
            )
            if first_week := intervals.agg(first_week_expr).first()[0]:
                clients = intervals.select(*CLIENT_KEY).distinct()
                existing_df = table.read(
                    table.partitions_from(first_week), among=clients
                )
                merged_df = _merge_sessions(
                    existing_df.select(*intervals.columns).union(intervals), max_gap
                )
                table.upsert(merged_df, _SESSION_KEY, instead_of=existing_df)

    return build_table_writer(
        filter_valid_snapshots(snapshots).drop("counters"),
        path,
        "ended_in",
        upsert_sessions,
    )


def _merge_sessions(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each client's intervals that overlap or are at most ``max_gap`` apart."""
    client_window = Window.partitionBy("client").orderBy("first_seen")
    max_previous_end = F.max("last_seen").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_silence", col("first_seen") > add_duration(max_previous_end, max_gap)
        )
        .withColumn("spell", count_if("after_silence").over(client_window))
        .groupBy("client", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("snapshots").alias("snapshots"),
        )
        .drop("spell")
        .withColumn("ended_in", week_start(to_local_date("last_seen")))
    )
