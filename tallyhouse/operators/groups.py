"""Size shuffle partitions by row count.

Spark sizes partitions by compressed bytes. Snapshots take thirty times their stored size in memory,
and many jobs then explode them into one row per source, so partitions sized that way spill.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

SNAPSHOTS_PER_TASK = 125_000

# Groups above this fraction of a partition's rows count as skewed and are not sent to one task.
_LARGE_GROUP_FRACTION = 0.25

# Maximum number of skewed keys collected to the driver for use in a filter.
_MOST_NAMED = 1_000

# A transformation that processes each group of rows independently.
Aggregator = Callable[[DataFrame], DataFrame]


def estimate_partition_count(spark: SparkSession, snapshots: int) -> int:
    """Return a partition count that uses every core and bounds the rows per partition."""
    return max(
        spark.sparkContext.defaultParallelism, ceil(snapshots / SNAPSHOTS_PER_TASK)
    )


def estimate_partitions_and_skewed_keys(
    rows: DataFrame, key: str
) -> tuple[int, list | None]:
    """Return the partition count for ``rows`` and the skewed values of a non-null ``key``.

    The values are ``None`` if there are too many to collect. Treat every key as skewed in that case.
    """
    # Take two extra rows: the rollup's grand total, and one more key to detect exceeding the limit.
    sizes = dict(rows.rollup(key).count().orderBy(desc("count")).take(_MOST_NAMED + 2))
    total = sizes.pop(None, 0)
    num_partitions = estimate_partition_count(rows.sparkSession, total)
    skewed_keys = [
        value
        for value, size in sizes.items()
        if size > _LARGE_GROUP_FRACTION * total / num_partitions
    ]
    return num_partitions, skewed_keys if len(skewed_keys) <= _MOST_NAMED else None


def aggregate_by_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    agg_fn: Aggregator,
    skew_agg_fn: Aggregator | None = None,
) -> DataFrame:
    """Repartition by ``group_cols`` into partitions of bounded size, then apply ``agg_fn``.

    Its aggregations and windows within a group then need no further shuffle. Skewed groups stay in
    their input partitions and use ``skew_agg_fn`` if one is given. There are at most four skewed
    groups per partition, so their keys can be broadcast.
    """
    sizes = rows.groupBy(*group_cols).count()
    total, max_size = sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    num_partitions = estimate_partition_count(rows.sparkSession, total)
    skew_threshold = _LARGE_GROUP_FRACTION * total / num_partitions
    if max_size <= skew_threshold:
        return agg_fn(rows.repartition(num_partitions, *group_cols))
    skewed_keys = broadcast(
        sizes.filter(col("count") > skew_threshold).select(*group_cols)
    )
    regular, skewed = (
        rows.join(skewed_keys, list(group_cols), how)
        for how in ("left_anti", "left_semi")
    )
    return agg_fn(regular.repartition(num_partitions, *group_cols)).unionByName(
        (skew_agg_fn or agg_fn)(skewed)
    )
