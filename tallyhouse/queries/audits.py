"""Data quality checks for responses, bucket objects, snapshots and client names."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import identity, lake, polling, snapshots
from tallyhouse.plans.ingest import STATUS_FOLDER
from tallyhouse.queries.common import TODAY
from tallyhouse.session import new_work_folder
from tallyhouse.sinks.outputs import publish_table
from tallyhouse.sources.tables import DataLocation, DataFolder


def response_field_inventory(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the keys and value types in the service's records, and when each was seen."""
    return polling.build_field_inventory(DataFolder(spark, data).responses())


def polling_outages(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find periods of consecutive failed polls for each firm."""
    return polling.find_outages(DataFolder(spark, data).responses())


def missed_polling_days(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Find the days on which fewer polls than usual were stored for a firm."""
    return polling.find_missed_polls(DataFolder(spark, data).snapshots(), today)


def shrunken_batches(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find batches with less than half the client count of the firm's recent batches."""
    return polling.find_undersized_batches(DataFolder(spark, data).snapshots())


def reconcile_responses_with_snapshots(
    spark: SparkSession, data: DataLocation
) -> DataFrame:
    """Check that each accepted response was stored in the history exactly once and in full."""
    tables = DataFolder(spark, data)
    return polling.reconcile_batches(
        tables.responses(), tables.snapshots(), tables.arrivals()
    )


def lake_schema_drift(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Detect schema drift across the bucket's snapshot files."""
    return lake.detect_schema_drift(
        DataFolder(spark, data).bucket_objects(), STATUS_FOLDER
    )


def lake_object_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Classify each object in the bucket as unexpected, corrupt, misplaced or valid."""
    return lake.audit_objects(DataFolder(spark, data).bucket_objects())


def snapshot_quality_by_day(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the snapshots with each data quality issue per day."""
    return snapshots.compute_daily_quality(DataFolder(spark, data).snapshots())


def counter_source_inventory(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Identify counters that are received but not in the catalog, or listed but no longer sent."""
    tables = DataFolder(spark, data)
    return snapshots.build_source_inventory(
        tables.snapshots(), tables.counter_sources()
    )


def ambiguous_openings(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find report rows that depend on a tie-break between conflicting snapshots."""
    return snapshots.find_ambiguous_openings(DataFolder(spark, data).snapshots())


def shared_trade_names(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find trade names used by multiple partnerships."""
    return identity.find_shared_names(DataFolder(spark, data).snapshots())


def trade_name_variants(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find the spelling variants of each trade name and its canonical spelling."""
    return identity.find_name_variants(DataFolder(spark, data).snapshots())


def trade_name_history(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Publish each partnership's trade name history with validity intervals."""
    history = identity.build_name_history(DataFolder(spark, data).snapshots())
    return publish_table(history, new_work_folder(spark))


def approx_heavy_trade_names(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Use a sketch to find placeholder names that account for a large share of all snapshots."""
    return identity.find_frequent_names(DataFolder(spark, data).snapshots())


def client_identity_groups(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Group partnerships that belong to the same business, matching on names and tax ids."""
    return identity.resolve_identity_groups(DataFolder(spark, data).snapshots())
