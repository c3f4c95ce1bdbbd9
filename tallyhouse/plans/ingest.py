"""Ingest raw service responses as timestamped batches into a lake partitioned by Madrid date."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.drift import union_widened
from tallyhouse.functions.batches import batch_date, batch_key
from tallyhouse.functions.instants import LAKE_ZONE
from tallyhouse.functions.text import format_iso_timestamp
from tallyhouse.operators.records import explode_batch_records
from tallyhouse.operators.responses import (
    BATCH_KEY,
    validate_responses,
    get_latest_batches,
)
from tallyhouse.operators.tasks import repartition_small_scan
from tallyhouse.session import cached
from tallyhouse.sinks.table import Table, collect_partition_values

STATUS_FOLDER = "status"


@dataclass(frozen=True)
class IngestReceipt:
    """Write counts and output ``folders`` of one ingest run.

    ``replaced`` is the number of batches that overwrote a stored batch.
    """

    batches: int
    records: int
    replaced: int
    folders: Sequence[str] = field(default=(), compare=False)


def open_lake(spark: SparkSession, path: str) -> Table:
    """Open the snapshot table at ``path``, partitioned by Madrid date."""
    return Table(spark, path, partition_by="batch_date")


def ingest(responses: DataFrame, lake: Table, strict: bool = False) -> IngestReceipt:
    """Atomically upsert the batches of ``responses`` into ``lake``.

    Rejected responses are skipped; with ``strict`` they fail the run before any write. A stored
    batch is replaced only by a later response from the same second, so duplicate and out-of-order
    responses are safe. New batches are appended, and only partitions that contain a replaced batch
    are rewritten.
    """
    if strict and (rejected := get_rejected_responses(responses).first()):
        raise ValueError(
            f"Response {rejected.response_id} is refused: {rejected.reason}"
        )
    with cached(_find_new_or_updated_batches(responses, lake)) as batches:
        totals = batches.agg(
            count("*").alias("batches"),
            zeroifnull(F.sum("record_count")).alias("records"),
            count_if("replaces").alias("replaced"),
            collect_set(when(col("replaces"), col("batch_date"))).alias("rewritten"),
        ).first()
        if lake.exists and not totals.batches:
            return IngestReceipt(0, 0, 0)
        records = explode_batch_records(repartition_small_scan(batches))
        if totals.rewritten:
            unchanged = lake.read(totals.rewritten).join(
                batches, list(BATCH_KEY), "left_anti"
            )
            records = union_widened(unchanged, records)
        lake.update(records, replacing=totals.rewritten)
    return IngestReceipt(
        totals.batches, totals.records, totals.replaced, lake.newest_folders
    )


def build_batch_receipts(
    responses: DataFrame, folder: str = STATUS_FOLDER
) -> DataFrame:
    """Return one receipt per batch with its record count, object key and Madrid local time."""
    return get_latest_batches(responses).select(
        *BATCH_KEY,
        "response_id",
        col("record_count").alias("records_processed"),
        batch_key(folder, "firm_id", "ingestion_ts").alias("file_path"),
        format_iso_timestamp(col("ingestion_ts"), LAKE_ZONE).alias("batch_time"),
        "replaced",
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that fail validation, each with its first failed check."""
    rejected = validate_responses(responses).filter(col("reason").isNotNull())
    return rejected.select(
        "response_id", "firm_id", "fetched_at", "http_status", "reason"
    )


def lake_batches(lake: DataFrame) -> DataFrame:
    """Count the records and counter entries of each batch in the lake."""
    entry_count = coalesce(array_size("counters"), lit(0))
    return lake.groupBy(*BATCH_KEY, "batch_date", "ingestion_ts").agg(
        count("*").alias("records"), F.sum(entry_count).alias("counter_entries")
    )


def _find_new_or_updated_batches(responses: DataFrame, lake: Table) -> DataFrame:
    """Return batches that are new, or newer than their stored version (``replaces`` is true)."""
    batches = get_latest_batches(responses)
    if not lake.exists:
        return batches.withColumn("replaces", lit(False))
    version = struct("ingestion_ts", "response_id")
    stored = lake.read(collect_partition_values(responses, batch_date("fetched_at")))
    stored_versions = stored.groupBy(*BATCH_KEY).agg(F.max(version).alias("stored"))
    return (
        batches.join(stored_versions, list(BATCH_KEY), "left")
        .withColumn("replaces", col("stored").isNotNull())
        .filter(~col("replaces") | (version > col("stored")))
    )
