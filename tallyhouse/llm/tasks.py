"""Shared helpers for running corpus operator tasks and materializing intermediate results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.arrays import find_run_starts
from tallyhouse.operators.tasks import Batches
from tallyhouse.session import staged

# Defaults, applied only when not already set on the session.
CORPUS_SETTINGS = {
    # Limit Python worker memory regardless of text length.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLICE_BYTES = 1 << 20
_OUTPUT_BYTES = 4 << 20

Materializer = Callable[[DataFrame], DataFrame]


def configure_for_corpus(spark: SparkSession) -> SparkSession:
    for key, value in CORPUS_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in shared storage until the context exits.

    The tables survive executor loss, so their upstream shuffle files are cleaned up immediately.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    with ExitStack() as stack:
        stack.callback(spark.conf.set, _SHUFFLE_CLEANUP_KEY, previous_value)
        yield lambda df: stack.enter_context(staged(spark, df))


def hash_bucket(num_buckets: int | Column, *keys: str | Column) -> Column:
    """Hash the keys into one of ``num_buckets`` buckets, deterministically across task retries."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def estimate_bucket_count(df: DataFrame, bytes_per_bucket: int) -> int:
    """Return the bucket count (at least 1) for about ``bytes_per_bucket`` of ``text`` each."""
    row_bytes = coalesce(octet_length("text"), lit(0)) + 16
    return max(
        1, math.ceil((df.agg(F.sum(row_bytes)).first()[0] or 0) / bytes_per_bucket)
    )


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def to_arrow_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches([to_record_batch(columns, schema)])


def slice_texts_by_size(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> list[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts(
        (np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)])]


def map_text_to_struct(
    text: Column, func: Callable[[pa.Array], Sequence], ddl: str
) -> Column:
    """Map each text to a struct. ``func`` takes a batch of texts and returns an array per field."""
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in slice_texts_by_size(texts):
                yield to_record_batch(func(texts[text_slice]), schema).to_struct_array()

    return arrow_udf(run, DataType.fromDDL(ddl))(text.cast("string"))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, batching the output by estimated size."""
    schema = arrow_schema(ddl)

    def run(batches: Batches) -> Batches:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        buffer, buffer_size = [], 0
        for row in func(input_rows):
            buffer.append(row)
            buffer_size += sum(
                len(value) if isinstance(value, bytes | str) else 32 for value in row
            )
            if buffer_size >= _OUTPUT_BYTES:
                yield to_record_batch(list(zip(*buffer)), schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield to_record_batch(list(zip(*buffer)), schema)

    return df.mapInArrow(run, ddl)
