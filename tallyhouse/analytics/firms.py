"""Workload per accounting firm, and the backlog that the daily report omits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, when

from tallyhouse.operators.counters import with_backlog
from tallyhouse.operators.snapshots import (
    CLIENT_DAY_KEY,
    first_snapshots,
    snapshot_sort_key,
    filter_valid_snapshots,
)


def compute_firm_workload(snapshots: DataFrame, queues: Sequence[str]) -> DataFrame:
    """Aggregate each firm's daily backlog from the opening snapshots of all its partnerships."""
    key = ("firm_id", "partnership_id")
    opening_snapshots = first_snapshots(
        filter_valid_snapshots(snapshots, key).drop("client"), (*key, "date")
    )
    return (
        with_backlog(opening_snapshots, queues)
        .groupBy("firm_id", "date")
        .agg(
            count("*").alias("partnerships"),
            count_if(col("backlog") > 0).alias("partnerships_with_work"),
            F.sum("backlog").alias("backlog"),
            F.max("backlog").alias("largest_backlog"),
        )
    )


def compute_unreported_backlog(
    snapshots: DataFrame, queues: Sequence[str]
) -> DataFrame:
    """Compute the backlog omitted from the report on days when partnerships share a client name.

    ``shown`` is the backlog of the reported row, whose snapshot may have a null partnership id.
    ``hidden`` is the total backlog in the opening snapshots of all other partnerships.
    """
    valid_snapshots = filter_valid_snapshots(snapshots, keep=["partnership_id"])
    opening_snapshots = first_snapshots(
        valid_snapshots, ("partnership_id", *CLIENT_DAY_KEY)
    )
    has_partnership = col("partnership_id").isNotNull()
    partnership_backlog = when(has_partnership, col("backlog")).otherwise(0)
    return (
        with_backlog(
            opening_snapshots.withColumn("order", snapshot_sort_key(~has_partnership)),
            queues,
        )
        .groupBy(*CLIENT_DAY_KEY)
        .agg(
            count_if(has_partnership).alias("partnerships"),
            min_by("backlog", "order").alias("shown"),
            (F.sum(partnership_backlog) - min_by(partnership_backlog, "order")).alias(
                "hidden"
            ),
        )
        .filter(col("partnerships") > 1)
    )
