"""Helpers for CPU-heavy row processing: repartition small scans and map Python over partitions."""

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

import tallyhouse

Batches = Iterator[pa.RecordBatch]

ROWS_PER_BATCH = 20_000

_MAX_FAN_OUT = 8

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tallyhouse)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle; otherwise return it unchanged.

    Spark splits files by their compressed size, which underestimates the cost of parsing or
    formatting their rows.
    """
    num_partitions = max(df.rdd.getNumPartitions(), 1)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 4 * num_partitions > num_cores
        else df.repartition(min(num_cores, num_partitions * _MAX_FAN_OUT))
    )


def map_to_rows(
    df: DataFrame, func: Callable[[Batches], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and convert the yielded tuples to rows."""
    output_schema = DataType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(output_schema))

    def map_partition(batches: Batches) -> Batches:
        results = func(batches)
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(map_partition, output_schema)
