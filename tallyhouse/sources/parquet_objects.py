"""Read Parquet objects with schema drift.

Spark's built-in reader requires one physical type per column. It fails when a column is an integer
in one file and a float in another, or when an empty list has no element type. It also skips certain
file names. This module distributes objects across Spark tasks, which read them in batches with
Arrow and cast them to a common schema, matching columns by name.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    posexplode_outer,
    timestamp_seconds,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tallyhouse.drift import (
    apply_declared_types,
    to_storable_type,
    widen,
    disambiguate_field_names,
)
from tallyhouse.functions.batches import batch_date
from tallyhouse.functions.instants import SECONDS_PER_HOUR
from tallyhouse.operators.tasks import ROWS_PER_BATCH, Batches, map_to_rows
from tallyhouse.sources.bucket import open_object_files

_FILE_METADATA_SCHEMA = (
    "object_key string, version long, rows long, hours array<long>, schema string"
)
_TIMESTAMP_SECONDS_TYPE = pa.timestamp("s", "UTC")


class UnreadableObjectError(ValueError):
    """Raised when an object is not a valid Parquet file or cannot be cast to the common schema."""


@dataclass(frozen=True)
class FileSummary:
    """Aggregated metadata for a set of files.

    ``schema`` is the merged schema of all files. ``days`` maps each non-empty day (Madrid time) to
    a fingerprint that changes when a file with rows for that day is added, removed or modified.
    """

    files: int
    rows: int
    schema: StructType
    days: dict[str, int]


def is_parquet_key() -> Column:
    return col("object_key").endswith(".parquet")


def filter_parquet_objects(objects: DataFrame, folder: str) -> DataFrame:
    """Return the objects at any depth under ``folder`` whose keys end in ``.parquet``."""
    return objects.where(col("object_key").startswith(f"{folder}/") & is_parquet_key())


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's ``rows`` and ``days`` (Madrid time) using only its footer and timestamps.

    Each task also emits one row with a null key and the merged ``schema`` of its files.
    """
    fingerprint = xxhash64("object_key", "modified_at", "size_bytes")
    metadata = map_to_rows(
        files.withColumn("version", fingerprint).drop("modified_at"),
        _read_file_metadata,
        _FILE_METADATA_SCHEMA,
    )
    days = transform("hours", lambda seconds: batch_date(timestamp_seconds(seconds)))
    return metadata.withColumn("days", array_distinct(days)).drop("hours")


def summarize_files(metadata: DataFrame) -> FileSummary:
    """Aggregate file metadata, collecting one row per day and at most one per task."""
    is_first_day = coalesce(col("place"), lit(0)) == 0
    stats = (
        metadata.select("*", posexplode_outer("days").alias("place", "day"))
        .groupBy("day", "schema")
        .agg(
            count(when(is_first_day, col("object_key"))).alias("files"),
            zeroifnull(F.sum(when(is_first_day, col("rows")))).alias("rows"),
            bit_xor("version").alias("version"),
        )
        .collect()
    )
    file_count = sum(row.files for row in stats)
    row_count = sum(row.rows for row in stats)
    schemas = [
        StructType.fromJson(json.loads(row.schema)) for row in stats if row.schema
    ]
    fingerprints = {row.day: row.version for row in stats if row.day}
    return FileSummary(
        file_count,
        row_count,
        apply_declared_types(_merge_file_schemas(schemas)),
        fingerprints,
    )


def read_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Read all ``files`` and cast their rows to ``schema``.

    The job fails if a file is unreadable or a numeric cast would overflow or lose precision.
    """
    result_schema = disambiguate_field_names(to_storable_type(schema))
    read_schema = to_arrow_schema(to_storable_type(schema))
    renamed_schema = to_arrow_schema(result_schema)

    def concat_and_rename(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = pa.concat_batches(batches).columns
        return pa.record_batch(
            [c.view(f.type) for c, f in zip(columns, renamed_schema)], renamed_schema
        )

    def decode(batches: Batches) -> Batches:
        buffer, row_count = [], 0
        for row, source in open_object_files(batches):
            with opened(row["object_key"], source) as file:
                for batch in read_conformed_batches(file, read_schema):
                    buffer.append(batch)
                    row_count += batch.num_rows
                    if row_count >= ROWS_PER_BATCH:
                        yield concat_and_rename(buffer)
                        buffer, row_count = [], 0
        if buffer:
            yield concat_and_rename(buffer)

    return files.drop("modified_at").mapInArrow(decode, result_schema)


@contextmanager
def opened(key: str, source: pa.NativeFile) -> Iterator[pq.ParquetFile]:
    """Open a Parquet object, re-raising read errors as ``UnreadableObjectError`` with its key."""
    try:
        yield pq.ParquetFile(source)
    except (pa.ArrowException, OSError, UnicodeDecodeError) as error:
        raise UnreadableObjectError(f"Cannot read {key}: {error}") from error


def read_conformed_batches(file: pq.ParquetFile, schema: pa.Schema) -> Batches:
    """Yield batches cast to ``schema``, filling missing columns with nulls.

    Casts are lossless, except that nanoseconds may be truncated.
    """
    available_columns = [
        name for name in file.schema_arrow.names if name in schema.names
    ]
    casts = {
        field.name: pc.CastOptions(field.type, allow_time_truncate=True)
        for field in schema
    }
    for batch in file.iter_batches(
        ROWS_PER_BATCH, columns=available_columns, use_threads=False
    ):
        columns = [
            (
                batch[field.name].cast(options=casts[field.name])
                if field.name in available_columns
                else pa.nulls(batch.num_rows, field.type)
            )
            for field in schema
        ]
        yield pa.record_batch(columns, schema)


def _read_file_metadata(batches: Batches) -> Iterator[tuple]:
    serialized_schemas = set()
    for row, source in open_object_files(batches):
        with opened(row["object_key"], source) as file:
            schema = file.schema_arrow
            serialized_schemas.add(schema.remove_metadata().serialize().to_pybytes())
            hours = _read_hour_buckets(file, schema)
            yield row["object_key"], row["version"], file.metadata.num_rows, hours, None
    schemas = [
        from_arrow_schema(pa.ipc.read_schema(pa.py_buffer(schema)))
        for schema in serialized_schemas
    ]
    yield None, None, None, None, _merge_file_schemas(schemas).json()


def _read_hour_buckets(file: pq.ParquetFile, schema: pa.Schema) -> list[int | None]:
    """Return a file's distinct ingestion hours in epoch seconds; None marks missing timestamps."""
    index = schema.get_field_index("ingestion_ts")
    if index < 0 or not pa.types.is_timestamp(schema[index].type):
        return [None] if file.metadata.num_rows else []
    hours = set()
    for batch in file.iter_batches(columns=["ingestion_ts"], use_threads=False):
        epoch_seconds = (
            batch[0]
            .unique()
            .cast(_TIMESTAMP_SECONDS_TYPE, safe=False)
            .view(pa.int64())
            .to_pylist()
        )
        hours.update(ts and ts - ts % SECONDS_PER_HOUR for ts in epoch_seconds)
    return list(hours)


def _merge_file_schemas(schemas: list[StructType]) -> StructType:
    """Merge schemas, starting with the widest so that it determines the column order."""
    widest_first = sorted(schemas, key=lambda schema: (-len(schema), schema.json()))
    return reduce(widen, widest_first, StructType())
