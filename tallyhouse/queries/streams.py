"""Run each streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.ingest import lake_batches
from tallyhouse.plans.report import ReportOptions
from tallyhouse.queries.common import SNAPSHOT_SUMMARY, flatten_snapshots
from tallyhouse.session import new_work_folder
from tallyhouse.sinks.table import Table
from tallyhouse.sources.tables import DataLocation, DataFolder
from tallyhouse.streaming import alerts, responses, snapshots
from tallyhouse.streaming.runner import run_available_now


def stream_ingest_responses(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Ingest the responses as a stream and summarize the lake's batches."""
    tables = DataFolder(spark, data)
    path = new_work_folder(spark)
    run_available_now(responses.stream_ingest(tables.response_stream(), path))
    return lake_batches(Table(spark, path).read())


def stream_poll_health(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute polling success and record volume over three-hour windows that slide hourly."""
    tables = DataFolder(spark, data)
    path = new_work_folder(spark)
    run_available_now(responses.poll_health(tables.response_stream(), path))
    return Table(spark, path).read().drop("month")


def stream_delivery_lag(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the lag between each response and the delivery of its batch."""
    tables = DataFolder(spark, data)
    path = new_work_folder(spark)
    run_available_now(
        responses.delivery_lag(tables.response_stream(), tables.arrival_stream(), path)
    )
    return Table(spark, path).read().drop("date")


def stream_daily_counters(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Incrementally update the daily opening counters table as snapshots arrive."""
    tables = DataFolder(spark, data)
    path = new_work_folder(spark)
    run_available_now(
        snapshots.stream_daily_openings(tables.snapshot_stream(), path, ReportOptions())
    )
    return Table(spark, path).read().drop("entries")


def stream_current_status(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Maintain the current status table: one row per client with its latest counters."""
    tables = DataFolder(spark, data)
    path = new_work_folder(spark)
    run_available_now(
        snapshots.current_status(tables.snapshot_stream(), path, ReportOptions())
    )
    return Table(spark, path).read().drop("shard")


def stream_dedupe_snapshots(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deduplicate incoming snapshots within the stream and against the stored history."""
    tables = DataFolder(spark, data)
    path = new_work_folder(spark)
    run_available_now(
        snapshots.stream_deduplicated_snapshots(
            tables.arrival_stream(), tables.snapshots(), path
        )
    )
    return flatten_snapshots(Table(spark, path).read(), *SNAPSHOT_SUMMARY)


def stream_client_presence(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Sessionize each client's snapshots into periods of continuous reporting."""
    tables = DataFolder(spark, data)
    path = new_work_folder(spark)
    run_available_now(
        snapshots.stream_presence_sessions(tables.snapshot_stream(), path)
    )
    return Table(spark, path).read().drop("ended_in")


def stream_backlog_alerts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Generate alerts that open when a queue reaches 100 and close when it drops below 50."""
    tables = DataFolder(spark, data)
    path = new_work_folder(spark)
    rule = alerts.AlertRule(tables.catalog().queues)
    run_available_now(alerts.backlog_alerts(tables.snapshot_stream(), path, rule))
    return Table(spark, path).read().drop("last_high_at", "closed_in")
