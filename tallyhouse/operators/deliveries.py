"""Merge delivered batches into stored snapshots.

A *delivery* is the set of rows in one batch with the same ``arrived_at``. It may be a new batch, an
exact duplicate or a correction. Deliveries are always passed in complete.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.drift import union_widened
from tallyhouse.functions.batches import batch_epoch


def exclude_deliveries(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the ``rows`` whose delivery does not appear in ``excluded``.

    Matching is null-safe on firm and ingestion timestamp, so applying a delivery is idempotent
    even if either is missing.
    """
    if "arrived_at" not in rows.columns or "arrived_at" not in excluded.columns:
        return rows
    delivery_keys = excluded.filter(col("arrived_at").isNotNull()).select(
        col("firm_id").alias("_firm"),
        batch_epoch("ingestion_ts").alias("_epoch"),
        col("arrived_at").alias("_arrived"),
    )
    same_delivery = [
        col("firm_id").eqNullSafe(col("_firm")),
        batch_epoch("ingestion_ts").eqNullSafe(col("_epoch")),
        col("arrived_at") == col("_arrived"),
    ]
    return rows.join(delivery_keys.distinct(), same_delivery, "left_anti")


def mark_superseded(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union both inputs and flag rows as ``superseded`` if their batch has a later delivery.

    Rows without a firm or ingestion timestamp belong to no batch, and neither supersede nor are
    superseded.
    """
    rows = union_widened(exclude_deliveries(existing, incoming), incoming)
    latest = (
        rows.filter(col("arrived_at").isNotNull())
        .groupBy(
            col("firm_id").alias("_firm"), batch_epoch("ingestion_ts").alias("_epoch")
        )
        .agg(F.max("arrived_at").alias("_latest"))
    )
    same_batch = [
        col("firm_id") == col("_firm"),
        batch_epoch("ingestion_ts") == col("_epoch"),
    ]
    is_superseded = col("_latest").isNotNull() & ~col("arrived_at").eqNullSafe(
        col("_latest")
    )
    marked = rows.join(latest, same_batch, "left").withColumn(
        "superseded", is_superseded
    )
    return marked.drop(*latest.columns)


def merge_deliveries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, keeping only the latest delivery of each batch."""
    return (
        mark_superseded(existing, incoming)
        .filter(~col("superseded"))
        .drop("superseded")
    )
