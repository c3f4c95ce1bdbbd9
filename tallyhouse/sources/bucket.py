"""Distributed listing of a bucket's objects as a DataFrame.

Each object has an ``object_key``, ``modified_at`` and ``size_bytes``. Its data is stored either
inline in the ``content`` column or in the file at that key under the URI in ``bucket``.
"""

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    try_validate_utf8,
    unix_micros,
    xxhash64,
)

from tallyhouse.operators.tasks import Batches, map_to_rows
from tallyhouse.sinks.versions import MANIFESTS_FOLDER, VERSION_PATTERN
from tallyhouse.storage import Storage
from tallyhouse.task_files import TaskFiles, resolve_task_uri

# Directories are repartitioned across tasks down to this depth, then listed recursively.
_PARALLEL_LISTING_DEPTH = 2
# A null size_bytes marks a directory that has not been listed yet.
_LISTING_SCHEMA = (
    "bucket string, object_key string, modified_at timestamp, size_bytes long"
)


def list_bucket_objects(
    spark: SparkSession, bucket: str, folder: str = "", versions: bool = False
) -> DataFrame:
    """Recursively list all files under ``folder``, of any name or size, without opening them.

    Keys are relative to ``bucket``. Versioned table directories are tracked by manifests and are
    skipped unless ``versions`` is true. A missing ``folder`` produces an empty result.
    """
    if not Storage(spark, bucket).exists():
        raise FileNotFoundError(f"The bucket does not exist: {bucket}")
    entries = spark.range(1, numPartitions=1).select(
        lit(resolve_task_uri(spark, bucket)).alias("bucket"),
        lit(folder).alias("object_key"),
        lit(None).cast("timestamp").alias("modified_at"),
        lit(None).cast("long").alias("size_bytes"),
    )
    for depth in range(_PARALLEL_LISTING_DEPTH + 1):
        expand = partial(
            _expand_folders, whole=depth == _PARALLEL_LISTING_DEPTH, versions=versions
        )
        entries = map_to_rows(entries, expand, _LISTING_SCHEMA)
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "object_key"
        )
    return entries


def has_loose_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has unversioned entries for ``list_bucket_objects`` to scan."""
    storage = Storage(spark, path)
    return storage.exists() and not all(map(_is_versioned_entry, storage.each_child()))


def open_object_files(batches: Batches) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield the metadata columns and an open file handle for each object in a task's batches."""
    files_by_bucket = {}
    for batch in batches:
        if "content" in batch.column_names:
            readers = (
                pa.BufferReader(content.as_buffer()) for content in batch["content"]
            )
            yield from zip(batch.drop_columns("content").to_pylist(), readers)
            continue
        for row in batch.to_pylist():
            files = files_by_bucket.setdefault(row["bucket"], TaskFiles(row["bucket"]))
            with files.open(row["object_key"]) as file:
                yield row, file


def read_landed_responses(
    spark: SparkSession, folder: str, firm_id: int, fetched_at: datetime | None = None
) -> DataFrame:
    """Read the ``*.json`` response bodies saved by one firm's poller as raw response rows.

    ``fetched_at`` defaults to each file's modification time.
    """

    def load_contents(batches: Batches) -> Batches:
        for row, file in open_object_files(batches):
            yield pa.RecordBatch.from_pylist([{**row, "content": file.read()}])

    fetch_ts = col("modified_at") if fetched_at is None else lit(fetched_at)
    files = list_bucket_objects(spark, folder).filter(
        col("object_key").endswith(".json")
    )
    metadata = files.select(
        "bucket", "object_key", unix_micros(fetch_ts).alias("micros")
    )
    contents = metadata.mapInArrow(
        load_contents, f"{metadata.schema.toNullable().toDDL()}, content binary"
    )
    return contents.select(
        xxhash64(lit(firm_id), "object_key").alias("response_id"),
        lit(firm_id).cast("long").alias("firm_id"),
        timestamp_micros("micros").alias("fetched_at"),
        lit(200).alias("http_status"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )


def _is_versioned_entry(name: str) -> bool:
    return name == MANIFESTS_FOLDER or bool(re.fullmatch(VERSION_PATTERN, name))


def _expand_folders(batches: Batches, whole: bool, versions: bool) -> Iterator[tuple]:
    """Yield files unchanged and expand directories one level, or recursively if ``whole``."""
    files = None
    for entry in (row for batch in batches for row in batch.to_pylist()):
        if entry["size_bytes"] is not None:
            yield tuple(entry.values())
            continue
        files = files or TaskFiles(entry["bucket"])
        pending_folders = [entry["object_key"]]
        while pending_folders:
            for child in files.children(folder := pending_folders.pop()):
                key = posixpath.join(folder, child.base_name)
                if child.is_file:
                    yield files.uri, key, child.mtime, child.size
                elif not versions and _is_versioned_entry(child.base_name):
                    continue
                elif whole:
                    pending_folders.append(key)
                else:
                    yield files.uri, key, None, None
