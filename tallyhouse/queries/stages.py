"""Intermediate stages of the daily report, for tracing a report row to its source snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyhouse.drift import column_named
from tallyhouse.functions.batches import filter_snapshots_by_days
from tallyhouse.functions.instants import ONE_DAY
from tallyhouse.functions.text import to_flat_value, format_json
from tallyhouse.operators import counters, snapshots
from tallyhouse.operators.readings import extract_readings
from tallyhouse.queries.common import TODAY
from tallyhouse.schemas import REPORT_SOURCES
from tallyhouse.sources.tables import DataLocation, DataFolder


def valid_snapshots(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the snapshots eligible for the report: those with a client name and a timestamp."""
    return _format_output(_valid_full_snapshots(DataFolder(spark, data).snapshots()))


def earliest_per_day(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the earliest snapshot per client and day, with all columns."""
    return _format_output(
        snapshots.first_snapshots(
            _valid_full_snapshots(DataFolder(spark, data).snapshots())
        )
    )


def latest_per_day(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the latest snapshot per client and day, with all columns."""
    return _format_output(
        snapshots.last_snapshots(
            _valid_full_snapshots(DataFolder(spark, data).snapshots())
        )
    )


def yesterday_latest(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Return each client's latest snapshot from yesterday, the fallback if it has none today."""
    yesterday_df = filter_snapshots_by_days(
        DataFolder(spark, data).snapshots(), [today - ONE_DAY]
    )
    return _format_output(snapshots.last_snapshots(_valid_full_snapshots(yesterday_df)))


def pivot_counters(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Pivot counters into report columns for every client poll, not just the first of the day."""
    readings_df = extract_readings(DataFolder(spark, data).snapshots(), REPORT_SOURCES)
    return counters.spread_values(readings_df, REPORT_SOURCES)


def _valid_full_snapshots(rows: DataFrame) -> DataFrame:
    """Return valid snapshots with their extra columns in a struct, also used as a tiebreaker."""
    extra_columns = [
        name for name in rows.columns if name not in ("counters", "ingestion_ts")
    ]
    flat_columns = {
        name: to_flat_value(column_named(name), rows.schema[name].dataType)
        for name in extra_columns
    }
    extra_struct = struct(
        *(column.alias(name) for name, column in flat_columns.items())
    )
    return snapshots.filter_valid_snapshots(
        rows.withColumn("rest", extra_struct), keep=["rest"]
    )


def _format_output(whole: DataFrame) -> DataFrame:
    counters_json = format_json("counters").alias("counters_json")
    output_df = whole.select("client", "ingested_at", "date", counters_json, "rest.*")
    return output_df.withColumnRenamed("clientAccount", "client_account_json")
