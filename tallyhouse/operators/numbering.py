"""Assign global row numbers without sorting the table in a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.session import checkpoint_rows

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def with_row_numbers(
    sorted_rows: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers to a sorted DataFrame, preserving its order.

    A row's number is its index within its partition plus the sizes of all preceding partitions.
    A sort resamples its partition boundaries on each evaluation, so the input is checkpointed
    first to keep them stable. One count per partition is collected to the driver.
    """
    checkpointed = checkpoint_rows(sorted_rows)
    sizes = dict(checkpointed.groupBy(spark_partition_id()).count().collect())
    ordered_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0))
    )
    offsets = from_json(
        lit(str(list(accumulate(ordered_sizes, initial=start)))), "array<bigint>"
    )
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return checkpointed.withColumn(
        output_col, get(offsets, spark_partition_id()) + row_index
    )
