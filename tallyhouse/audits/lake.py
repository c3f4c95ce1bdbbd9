"""Audit the bucket's files before compaction. Corrupt or unexpected files never fail these jobs."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_micros, when

from tallyhouse.functions.batches import batch_key_suffix
from tallyhouse.operators.tasks import Batches, map_to_rows
from tallyhouse.sources.bucket import open_object_files
from tallyhouse.sources.parquet_objects import (
    UnreadableObjectError,
    is_parquet_key,
    opened,
    filter_parquet_objects,
)

_TYPE_NAMES = {
    pa.int64(): "bigint",
    pa.float64(): "double",
    pa.string(): "string",
    pa.large_string(): "string",
    pa.bool_(): "boolean",
}


def detect_schema_drift(objects: DataFrame, folder: str) -> DataFrame:
    """Count files and rows per leaf field and type across the readable files in ``folder``."""
    leaf_fields = map_to_rows(
        filter_parquet_objects(objects, folder),
        _describe_leaf_fields,
        "object_key string, file_rows long, field string, field_type string",
    )
    return leaf_fields.groupBy("field", "field_type").agg(
        count("*").alias("files"),
        F.sum("file_rows").alias("file_rows"),
        F.min("object_key").alias("first_key"),
    )


def audit_objects(objects: DataFrame) -> DataFrame:
    """Assign each object a ``verdict``: stray, unreadable, empty, unstamped, misfiled or ok.

    A file's key is correct if it matches the Madrid date and the second of every row's timestamp.
    """
    object_stats = map_to_rows(
        objects,
        _inspect_objects,
        "object_key string, size_bytes long, records long, first_micros long, last_micros long",
    )
    matches_min_ts, matches_max_ts = (
        col("object_key").endswith(batch_key_suffix(timestamp_micros(micros)))
        for micros in ("first_micros", "last_micros")
    )
    verdict = (
        when(~is_parquet_key(), "stray")
        .when(col("records").isNull(), "unreadable")
        .when(col("records") == 0, "empty")
        .when(col("first_micros").isNull(), "unstamped")
        .when(~(matches_min_ts & matches_max_ts), "misfiled")
        .otherwise("ok")
    )
    return object_stats.select(
        "object_key", "size_bytes", "records", verdict.alias("verdict")
    )


class _FileSummary(NamedTuple):
    """``stamps`` holds the min and max timestamps in Unix microseconds, if every row has one."""

    schema: pa.Schema
    rows: int
    stamps: tuple[int | None, int | None]


def _try_read_file_summary(key: str, source: pa.NativeFile) -> _FileSummary | None:
    """Summarize a Parquet file, or return ``None`` if it is unreadable.

    Decodes the entire file, since a valid footer does not rule out corrupt data pages.
    """
    try:
        with opened(key, source) as file:
            bounds = [
                bound
                for batch in file.iter_batches(use_threads=False)
                for bound in _get_timestamp_range(batch)
            ]
            timestamp_range = (
                (min(bounds), max(bounds))
                if bounds and None not in bounds
                else (None, None)
            )
            return _FileSummary(
                file.schema_arrow, file.metadata.num_rows, timestamp_range
            )
    except UnreadableObjectError:
        return None


def _describe_leaf_fields(batches: Batches) -> Iterator[tuple]:
    for row, source in open_object_files(batches):
        if summary := _try_read_file_summary(row["object_key"], source):
            leaf_fields = {
                leaf
                for column in summary.schema
                for leaf in _iter_leaf_fields(column.name, column.type)
            }
            yield from (
                (row["object_key"], summary.rows, *leaf) for leaf in leaf_fields
            )


def _iter_leaf_fields(path: str, data_type: pa.DataType) -> Iterator[tuple[str, str]]:
    if pa.types.is_struct(data_type):
        for field in data_type:
            yield from _iter_leaf_fields(f"{path}.{field.name}", field.type)
    elif isinstance(data_type, pa.ListType | pa.LargeListType | pa.FixedSizeListType):
        yield from _iter_leaf_fields(f"{path}[]", data_type.value_type)
    elif pa.types.is_dictionary(data_type):
        yield from _iter_leaf_fields(path, data_type.value_type)
    else:
        yield path, (
            "timestamp"
            if pa.types.is_timestamp(data_type)
            else _TYPE_NAMES.get(data_type, "other")
        )


def _inspect_objects(batches: Batches) -> Iterator[tuple]:
    for row, source in open_object_files(batches):
        key, size = row["object_key"], row["size_bytes"]
        if key.endswith(".parquet") and (
            summary := _try_read_file_summary(key, source)
        ):
            yield key, size, summary.rows, *summary.stamps
        else:
            yield key, size, None, None, None


def _get_timestamp_range(batch: pa.RecordBatch) -> tuple[int | None, int | None]:
    """Return the min and max ``ingestion_ts`` in Unix microseconds.

    Returns ``(None, None)`` unless every row has a timestamp.
    """
    index = batch.schema.get_field_index("ingestion_ts")
    if (
        index < 0
        or batch[index].null_count
        or not pa.types.is_timestamp(batch[index].type)
    ):
        return None, None
    bounds = pc.min_max(batch[index].cast(pa.timestamp("us", "UTC"), safe=False))
    return bounds["min"].value, bounds["max"].value
