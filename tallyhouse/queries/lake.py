"""Ingestion, compaction and maintenance queries for stored snapshots."""

from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import drift, schemas
from tallyhouse.plans import arrivals, compaction, ingest, upkeep
from tallyhouse.queries.common import (
    RECORD_FIELDS,
    SNAPSHOT_SUMMARY,
    TODAY,
    flatten_snapshots,
)
from tallyhouse.session import new_work_folder
from tallyhouse.sinks.outputs import publish_table
from tallyhouse.sources.folders import read_objects
from tallyhouse.sources.tables import DataLocation, DataFolder, read_table

BUCKET_FOLDERS = ("status", "invoices", "payroll")


def ingest_status_responses(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Ingest all responses into a new lake and return its rows."""
    lake = ingest.open_lake(spark, new_work_folder(spark))
    ingest.ingest(DataFolder(spark, data).responses(), lake)
    batch_columns = ("firm_id", "ingestion_ts", "batch_date", "batch_epoch")
    return flatten_snapshots(lake.read(), *batch_columns, *RECORD_FIELDS)


def ingest_batch_receipts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return one receipt per batch with its record count, object key and Madrid local time."""
    return ingest.build_batch_receipts(DataFolder(spark, data).responses())


def rejected_responses(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the responses rejected during ingestion, with the rejection reason."""
    return ingest.get_rejected_responses(DataFolder(spark, data).responses())


def compact_status_lake(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compact the bucket's snapshot files, handling schema drift, and return the result."""
    bucket = new_work_folder(spark)
    objects = DataFolder(spark, data).bucket_objects()
    folder = ingest.STATUS_FOLDER
    key = compaction.compact(read_objects(objects, folder), bucket, folder).file_path
    schema = drift.widen(schemas.SNAPSHOT, schemas.RECORD)
    df = (
        read_table(spark, f"{bucket}/{key}")
        if key
        else drift.create_empty_df(spark, schema)
    )
    return flatten_snapshots(
        drift.conform_to_schema(df, schema), "firm_id", "ingestion_ts", *RECORD_FIELDS
    )


def compact_folders_with_receipts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compact each dataset in the bucket and return one compaction receipt per dataset."""
    bucket = new_work_folder(spark)
    objects = DataFolder(spark, data).bucket_objects()
    receipts = [
        compaction.compact(read_objects(objects, folder), bucket, folder)
        for folder in BUCKET_FOLDERS
    ]
    return spark.createDataFrame(map(astuple, receipts), compaction.RECEIPT_SCHEMA)


def upsert_snapshot_batches(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Write the snapshot history and upsert arrivals, so corrected batches replace old ones."""
    tables = DataFolder(spark, data)
    history_table = arrivals.publish_snapshots_by_day(
        tables.snapshots(), new_work_folder(spark)
    )
    arrivals.upsert_batches(tables.arrivals(), history_table)
    return flatten_snapshots(history_table.read(), *SNAPSHOT_SUMMARY, "arrived_at")


def compact_new_arrivals(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Write the snapshot history partitioned by day, append arrivals and return row counts."""
    tables = DataFolder(spark, data)
    history_table = arrivals.publish_snapshots_by_day(
        tables.snapshots(), new_work_folder(spark)
    )
    return arrivals.append_arrivals(tables.arrivals(), history_table)


def quarantine_invalid_snapshots(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Write snapshots excluded from the report to a quarantine table, with the reason."""
    invalid_df = upkeep.find_invalid_snapshots(DataFolder(spark, data).snapshots())
    quarantine_df = publish_table(invalid_df, new_work_folder(spark))
    columns = (
        "partnership_id",
        "firm_id",
        "trade_name",
        "ingestion_ts",
        "counters_json",
        "reason",
    )
    return flatten_snapshots(quarantine_df, *columns)


def dedupe_stored_snapshots(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rewrite the history without exact duplicates, recording each row's number of copies."""
    deduplicated_df = upkeep.distinct_snapshots(DataFolder(spark, data).snapshots())
    published_df = publish_table(deduplicated_df, new_work_folder(spark))
    return flatten_snapshots(published_df, *SNAPSHOT_SUMMARY, "copies")


def thin_old_snapshots(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Downsample history older than 30 days to each day's opening and closing snapshots."""
    snapshots = DataFolder(spark, data).snapshots()
    downsampled_df = upkeep.downsample_snapshots(
        snapshots, today - upkeep.FULL_DETAIL_RETENTION
    )
    published_df = publish_table(downsampled_df, new_work_folder(spark))
    return flatten_snapshots(
        published_df, "trade_name", "ingestion_ts", "counters_json"
    )
