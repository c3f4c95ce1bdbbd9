"""Data quality checks for snapshot defects that the report silently drops, hides or resolves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    least,
    lit,
    min_by,
    when,
)

from tallyhouse.functions.batches import UNSTAMPED
from tallyhouse.functions.instants import to_local_date
from tallyhouse.operators.counters import normalize_counters
from tallyhouse.operators.snapshots import (
    CLIENT_DAY_KEY,
    TRADE_NAME,
    filter_valid_snapshots,
)
from tallyhouse.plans.upkeep import distinct_snapshots
from tallyhouse.session import materialize


def compute_daily_quality(snapshots: DataFrame) -> DataFrame:
    """Count the rows with each defect per UTC day. A row can have several defects."""
    counters = normalize_counters(snapshots)
    sources = array_compact(counters["source"])
    counts = array_compact(counters["count"])
    num_entries = array_size(counters)
    defects = {
        "unnamed": col(TRADE_NAME).isNull(),
        "no_counters": counters.isNull() | (num_entries == 0),
        "repeated_source": array_size(array_distinct(sources)) < array_size(sources),
        "broken_entry": least(array_size(sources), array_size(counts)) < num_entries,
        "negative_count": array_min(counters["count"]) < 0,
    }
    day = coalesce(to_local_date("ingestion_ts").cast("string"), lit(UNSTAMPED))
    return (
        distinct_snapshots(snapshots.drop("copies"))
        .groupBy(day.alias("day"))
        .agg(
            F.sum("copies").alias("snapshots"),
            F.sum(col("copies") - 1).alias("repeats"),
            *(
                F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
                for name, condition in defects.items()
            ),
        )
    )


def build_source_inventory(
    snapshots: DataFrame, counter_sources: DataFrame
) -> DataFrame:
    """Return statistics for every source seen in the snapshots or listed in ``counter_sources``.

    This surfaces unlisted sources, which are otherwise ignored, and sources that stopped reporting.
    """
    entries = snapshots.select(
        col(TRADE_NAME).alias("client"),
        "ingestion_ts",
        inline(normalize_counters(snapshots)),
    )
    stats = (
        entries.filter(col("source").isNotNull())
        .groupBy("source")
        .agg(
            count("*").alias("entries"),
            count_distinct("client").alias("clients"),
            F.min("ingestion_ts").alias("first_seen"),
            F.max("ingestion_ts").alias("last_seen"),
            F.min("count").alias("min_count"),
            F.max("count").alias("max_count"),
        )
    )
    listed = counter_sources.select("source", lit(True).alias("listed"))
    return listed.join(stats, "source", "full").fillna(
        {"listed": False, "entries": 0, "clients": 0}
    )


def find_ambiguous_openings(snapshots: DataFrame) -> DataFrame:
    """Return the report rows for which conflicting snapshots share the day's earliest timestamp.

    Ties are detected from names and timestamps alone; counters are compared only for tied rows.
    """
    tie_key = [*CLIENT_DAY_KEY, "ingested_at"]
    valid_df = filter_valid_snapshots(snapshots)
    ties = (
        valid_df.groupBy(*tie_key)
        .count()
        .groupBy(*CLIENT_DAY_KEY)
        .agg(
            F.min("ingested_at").alias("ingested_at"),
            min_by("count", "ingested_at").alias("n"),
        )
        .filter(col("n") > 1)
    )
    return (
        valid_df.join(materialize(ties), tie_key, "left_semi")
        .groupBy(*tie_key, "counters")
        .count()
        .groupBy(*tie_key)
        .agg(F.sum("count").alias("tied_rows"), count("*").alias("versions"))
        .filter(col("versions") > 1)
    )
