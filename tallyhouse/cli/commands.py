"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
from argparse import Namespace
from collections.abc import Iterator
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.audits import lake as lake_audits
from tallyhouse.functions.instants import UTC, today_in
from tallyhouse.plans import (
    arrivals,
    compaction,
    erasure,
    exports,
    ingest,
    repair,
    upkeep,
)
from tallyhouse.plans.daily_run import run_daily_pipeline
from tallyhouse.plans.named_files import publish_named_files
from tallyhouse.plans.report import ReportOptions, closing_report, daily_report
from tallyhouse.queries import get_named_queries
from tallyhouse.sinks.outputs import publish_table
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.versions import VersionedFolder
from tallyhouse.sources.bucket import list_bucket_objects, read_landed_responses
from tallyhouse.sources.folders import read_folder
from tallyhouse.sources.tables import DataFolder, read_table
from tallyhouse.streaming.jobs import STREAMING_JOBS
from tallyhouse.streaming.runner import run_available_now

Receipts = Iterator[dict]


def ingest_responses(spark: SparkSession, args: Namespace) -> Receipts:
    """Ingest raw responses into the lake."""
    lake = ingest.open_lake(spark, f"{args.bucket}/{args.folder}")
    receipt = ingest.ingest(_read_responses(spark, args), lake, strict=args.strict)
    yield {"lake": lake.path, **asdict(receipt)}


def compact(spark: SparkSession, args: Namespace) -> Receipts:
    """Compact each folder's small files into <folder>_grouped."""
    for folder in args.folders:
        yield asdict(
            compaction.compact_folder(spark, args.bucket, folder, args.single_file)
        )


def export_csv(spark: SparkSession, args: Namespace) -> Receipts:
    """Export the daily report as a dated CSV."""
    options = _build_report_options(args)
    report = _report(spark, args, options)
    yield asdict(
        exports.export_report_csv(report, args.out, options.today, args.single_file)
    )


def export_sheet(spark: SparkSession, args: Namespace) -> Receipts:
    """Overwrite a spreadsheet tab with the daily report."""
    report = _report(spark, args, _build_report_options(args))
    yield asdict(exports.export_report_sheet(report, args.target))


def export_firm_reports(spark: SparkSession, args: Namespace) -> Receipts:
    """Export a separate daily report for each firm as CSV."""
    yield asdict(
        exports.export_firm_reports(
            _read_input(spark, args), args.out, _build_report_options(args)
        )
    )


def export_raw(spark: SparkSession, args: Namespace) -> Receipts:
    """Export a full table as a dated CSV."""
    df = _read_input(spark, args)
    yield asdict(
        exports.export_raw_csv(df, args.out, _resolve_run_date(args), args.single_file)
    )


def daily(spark: SparkSession, args: Namespace) -> Receipts:
    """Run the daily pipeline: ingest, compact, report and export."""
    responses = _read_responses(spark, args)
    options = _build_report_options(args)
    yield asdict(
        run_daily_pipeline(
            responses, args.bucket, args.out, args.target, options, args.folder
        )
    )


def add_arrivals(spark: SparkSession, args: Namespace) -> Receipts:
    """Merge incoming batches into a date-partitioned table, created from the input if missing."""
    incoming = read_table(spark, args.arrivals)
    table = ingest.open_lake(spark, args.target)
    if not table.exists:
        table = arrivals.publish_snapshots_by_day(_read_input(spark, args), args.target)
    write_fn = (
        arrivals.append_arrivals if args.keep_corrected else arrivals.upsert_batches
    )
    write_fn(incoming, table)
    yield _build_table_receipt(table)


def update_report(spark: SparkSession, args: Namespace) -> Receipts:
    """Apply incoming batches to a stored report, created from the input if missing."""
    snapshots = _read_input(spark, args)
    options = _build_report_options(args)
    table = Table(spark, args.target)
    if not table.exists:
        table = arrivals.publish_report_by_date(snapshots, args.target, options)
    arrivals.refresh_report(snapshots, read_table(spark, args.arrivals), table, options)
    yield _build_table_receipt(table)


def quarantine(spark: SparkSession, args: Namespace) -> Receipts:
    """Publish the invalid snapshots excluded from the report, with the rejection reason."""
    yield _publish_with_receipt(
        upkeep.find_invalid_snapshots(_read_input(spark, args)), args.target
    )


def dedupe(spark: SparkSession, args: Namespace) -> Receipts:
    """Publish the snapshots with exact duplicates removed."""
    yield _publish_with_receipt(
        upkeep.distinct_snapshots(_read_input(spark, args)), args.target
    )


def thin(spark: SparkSession, args: Namespace) -> Receipts:
    """Downsample older days to their first and last snapshots, and publish the result."""
    downsampled = upkeep.downsample_snapshots(
        _read_input(spark, args), _resolve_run_date(args) - timedelta(args.keep_days)
    )
    yield _publish_with_receipt(downsampled, args.target)


def audit_bucket(spark: SparkSession, args: Namespace) -> Receipts:
    """Audit every object in a bucket, publish the results and count them by verdict."""
    results = publish_table(
        lake_audits.audit_objects(list_bucket_objects(spark, args.bucket)), args.target
    )
    yield {"table": args.target, **dict(results.groupBy("verdict").count().collect())}


def named_files(spark: SparkSession, args: Namespace) -> Receipts:
    """Refresh a small bucket's compacted file, raw dump and report, each as a single file."""
    files = publish_named_files(
        spark, args.bucket, args.folder, _build_report_options(args)
    )
    yield asdict(files) if files else {}


def repair_bucket(spark: SparkSession, args: Namespace) -> Receipts:
    """Restore missing and corrupt batch files from the responses, and publish the receipts."""
    receipts = repair.repair_lake(
        _read_responses(spark, args), args.bucket, args.folder
    )
    action_counts = publish_table(receipts, args.target).groupBy("action").count()
    yield {"table": args.target, **dict(action_counts.collect())}


def erase(spark: SparkSession, args: Namespace) -> Receipts:
    """Permanently erase inactive partnerships from a table and the lake, and publish the log."""
    erasure_log = erasure.erase_inactive_partnerships(
        spark, args.table, args.bucket, args.before, args.folder
    )
    rows_erased = (
        publish_table(erasure_log, args.target).agg(F.sum("rows_erased")).first()[0]
    )
    yield {"table": args.target, "rows_erased": rows_erased or 0}


def stream(spark: SparkSession, args: Namespace) -> Receipts:
    """Run a streaming job that updates a table from new files in a data folder."""
    tables = DataFolder(spark, args.tables, args.bytes_per_batch)
    writer = STREAMING_JOBS[args.job](tables, args.target)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)
    yield {"table": args.target}


def query(spark: SparkSession, args: Namespace) -> Receipts:
    """Run a named query over a data folder and publish its result."""
    query_fn = get_named_queries()[args.name]
    kwargs = (
        {"today": _resolve_run_date(args)}
        if "today" in inspect.signature(query_fn).parameters
        else {}
    )
    yield _publish_with_receipt(query_fn(spark, args.tables, **kwargs), args.target)


def versions(spark: SparkSession, args: Namespace) -> Receipts:
    """List a versioned table's version folders and whether each is in use."""
    for folder, in_use in VersionedFolder(spark, args.target).versions().items():
        yield {"folder": folder, "in_use": in_use}


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.loose_files:
        return read_table(spark, args.input)
    bucket, _, folder = args.input.rstrip("/").rpartition("/")
    return read_folder(spark, bucket, folder).read().drop("batch_date")


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.landed:
        return read_landed_responses(spark, args.landed, args.firm)
    return read_table(spark, args.responses)


def _resolve_run_date(args: Namespace) -> date:
    return args.today or today_in(UTC)


def _build_report_options(args: Namespace) -> ReportOptions:
    return ReportOptions(args.today, args.zone, args.sources, args.zero_fill)


def _report(spark: SparkSession, args: Namespace, options: ReportOptions) -> DataFrame:
    return (closing_report if args.closing else daily_report)(
        _read_input(spark, args), options
    )


def _build_table_receipt(table: Table) -> dict:
    return {"table": table.path, "rows": table.read().count()}


def _publish_with_receipt(df: DataFrame, target: str) -> dict:
    return {"table": target, "rows": publish_table(df, target).count()}
