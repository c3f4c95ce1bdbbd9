"""Queries for the daily report and its exports, variants and revisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.functions.instants import LAKE_ZONE
from tallyhouse.plans import arrivals, exports, past_runs, report
from tallyhouse.plans.daily_run import run_daily_pipeline
from tallyhouse.plans.ingest import STATUS_FOLDER
from tallyhouse.plans.report import REPORT_ORDER, ReportOptions, daily_report
from tallyhouse.queries.common import TODAY
from tallyhouse.session import new_work_folder
from tallyhouse.sinks.csv import read_csv
from tallyhouse.sinks.outputs import publish_table
from tallyhouse.sinks.sheet import build_upload_ranges
from tallyhouse.sources.parquet_objects import filter_parquet_objects, read_files
from tallyhouse.sources.tables import DataLocation, DataFolder, read_table


def daily_counters(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Return daily opening counters sorted by date and client, with today's gaps filled."""
    report_df = daily_report(DataFolder(spark, data).snapshots(), ReportOptions(today))
    return report_df.orderBy(*REPORT_ORDER)


def daily_counters_csv(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Export the daily report as a dated CSV and read it back."""
    report_df = daily_report(DataFolder(spark, data).snapshots(), ReportOptions(today))
    return read_csv(
        spark, exports.export_report_csv(report_df, new_work_folder(spark), today).path
    )


def daily_counters_sheet(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Publish the daily report as a spreadsheet grid and read it back."""
    report_df = daily_report(DataFolder(spark, data).snapshots(), ReportOptions(today))
    return read_table(
        spark, exports.export_report_sheet(report_df, new_work_folder(spark)).target
    )


def sheet_upload_ranges(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Split the published grid into ranges, one per spreadsheet upload request."""
    return build_upload_ranges(daily_counters_sheet(spark, data, today))


def firm_daily_counters_csv(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Export one daily report CSV per firm and read them all back."""
    snapshots = DataFolder(spark, data).snapshots()
    export = exports.export_firm_reports(
        snapshots, new_work_folder(spark), ReportOptions(today)
    )
    return read_csv(spark, export.path)


def raw_snapshots_csv(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Export the full history to a dated CSV, with nested values as JSON, and read it back."""
    export = exports.export_raw_csv(
        DataFolder(spark, data).snapshots(), new_work_folder(spark), today
    )
    column_renames = {
        "clientAccount": "client_account_json",
        "counters": "counters_json",
    }
    return read_csv(spark, export.path).withColumnsRenamed(column_renames)


def responses_to_daily_report(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Run ingestion, compaction and both exports on the raw responses, and read the CSV back."""
    root = new_work_folder(spark)
    responses = DataFolder(spark, data).responses()
    options = ReportOptions(today)
    run = run_daily_pipeline(
        responses, f"{root}/bucket", f"{root}/exports", f"{root}/sheet", options
    )
    return read_csv(spark, run.csv.path)


def daily_counters_from_lake(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Build the daily report directly from the bucket's small files, without compaction."""
    files = filter_parquet_objects(
        DataFolder(spark, data).bucket_objects(), STATUS_FOLDER
    )
    return daily_report(read_files(files, schemas.REPORT_INPUT), ReportOptions(today))


def daily_counters_zero_filled(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Build the daily report with missing counters set to 0, for aggregation and charting."""
    options = ReportOptions(today, null_to_zero=True)
    return daily_report(DataFolder(spark, data).snapshots(), options)


def daily_counters_madrid_days(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Build the daily report with day boundaries in Madrid time, matching the lake's folders."""
    return daily_report(
        DataFolder(spark, data).snapshots(), ReportOptions(today, zone=LAKE_ZONE)
    )


def daily_counters_by_partnership(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Build the daily report keyed by partnership, so shared or changed names do not affect it."""
    snapshots = DataFolder(spark, data).snapshots()
    return daily_report(snapshots, ReportOptions(today), key=["partnership_id"])


def daily_counters_all_sources(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Build the daily report with a column per source in the data, including unlisted sources."""
    return report.build_all_sources_report(
        DataFolder(spark, data).snapshots(), ReportOptions(today)
    )


def daily_counters_forward_filled(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Build the daily report, forward-filling gaps from the last snapshot for up to seven days."""
    return report.build_forward_filled_report(
        DataFolder(spark, data).snapshots(), ReportOptions(today)
    )


def carried_forward_today(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Return yesterday's closing counters for clients with no snapshot today."""
    return report.build_carried_rows(
        DataFolder(spark, data).snapshots(), ReportOptions(today)
    )


def next_day_closing_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Publish each client's closing counters per day, dated the following day."""
    closing_df = report.closing_report(
        DataFolder(spark, data).snapshots(), ReportOptions()
    )
    return publish_table(closing_df, new_work_folder(spark))


def counters_long_table(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Publish one row per counter entry of each day's opening snapshot."""
    entries_df = report.explode_opening_entries(DataFolder(spark, data).snapshots())
    return publish_table(entries_df, new_work_folder(spark))


def merge_arrivals_into_report(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Write the daily report, then recompute only the dates affected by arrivals."""
    tables = DataFolder(spark, data)
    options = ReportOptions(today)
    snapshots = tables.snapshots()
    report_table = arrivals.publish_report_by_date(
        snapshots, new_work_folder(spark), options
    )
    arrivals.refresh_report(snapshots, tables.arrivals(), report_table, options)
    return report_table.read()


def report_restatements(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the reported values changed by late-arriving or corrected batches."""
    tables = DataFolder(spark, data)
    return arrivals.find_restated_values(
        tables.snapshots(), tables.arrivals(), tables.catalog().sources
    )


def report_change_feed(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive report runs."""
    tables = DataFolder(spark, data)
    return past_runs.build_change_feed(tables.snapshots(), tables.report_runs())


def backfill_carried_rows(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Reconstruct the carried-forward rows of each past report run."""
    tables = DataFolder(spark, data)
    return past_runs.get_past_carried_rows(
        tables.snapshots(), tables.report_runs(), ReportOptions()
    )


def status_at_report_runs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each client's latest backlog and its age as of the start of each report run."""
    tables = DataFolder(spark, data)
    queues = tables.catalog().queues
    return past_runs.get_backlog_as_of_runs(
        tables.snapshots(), tables.report_runs(), queues
    )
