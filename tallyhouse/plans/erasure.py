"""Erase long-inactive partnerships from the stored history and from its source lake.

Deleting them only from the compacted table is not enough: the next compaction would restore them
from the lake's files. Every file that contains their rows is therefore rewritten in place.
"""

import posixpath
from collections.abc import Iterator
from datetime import date
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
    timestamp_micros,
    when,
    zeroifnull,
)

from tallyhouse.functions.instants import start_of_day
from tallyhouse.operators.tasks import Batches, map_to_rows
from tallyhouse.plans.ingest import STATUS_FOLDER
from tallyhouse.session import materialize, staged
from tallyhouse.sinks.outputs import HISTORY_SUFFIX
from tallyhouse.sources.bucket import open_object_files, list_bucket_objects
from tallyhouse.sources.parquet_objects import is_parquet_key, opened
from tallyhouse.storage import Storage
from tallyhouse.task_files import TaskFiles, resolve_task_uri

_FILE_KEY = ["location", "bucket", "object_key"]
_FILE_KEY_SCHEMA = "location string, bucket string, object_key string"
_ID_STATS_SCHEMA = f"{_FILE_KEY_SCHEMA}, id long, rows long, last_micros long"
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ROW_GROUP_SIZE = 1 << 17


def erase_inactive_partnerships(
    spark: SparkSession,
    table_path: str,
    bucket: str,
    cutoff: date,
    folder: str = STATUS_FOLDER,
) -> DataFrame:
    """Erase partnerships whose latest timestamp in any location is before the UTC day ``cutoff``.

    Covers the table at ``table_path``, its retained versions, and each Parquet file under
    ``folder``. Rows with a null id are kept, as are partnerships with no timestamp at all. Affected
    files are replaced atomically, preserving their keys and schemas; other files are untouched. An
    unreadable file fails the run before anything is modified.

    Returns an erasure log with one row per location (the object key or the table name).
    """
    lake_files = list_bucket_objects(spark, bucket, folder, versions=True).filter(
        is_parquet_key()
    )
    lake_files = lake_files.withColumn("location", col("object_key")).select(_FILE_KEY)
    files = reduce(DataFrame.union, _list_table_files(spark, table_path), lake_files)
    with (
        staged(spark, map_to_rows(files, _scan_id_stats, _ID_STATS_SCHEMA)) as id_stats,
        staged(spark, _build_erasure_plan(id_stats, cutoff)) as plan,
    ):
        # Delete rows with null timestamps first. If an interrupted run left only those rows for a
        # partnership, a restart could no longer identify it as inactive.
        _rewrite_without_ids(plan, "unstamped_ids", only_unstamped=True).count()
        rewritten = materialize(_rewrite_without_ids(plan, "ids", only_unstamped=False))
        return materialize(_build_erasure_log(plan, rewritten))


def _build_erasure_plan(id_stats: DataFrame, cutoff: date) -> DataFrame:
    """Return each file's row counts and the ``ids`` to erase (bounded by its row count)."""
    last_seen = id_stats.groupBy("id").agg(F.max("last_micros").alias("last_seen"))
    is_inactive = timestamp_micros("last_seen") < start_of_day(cutoff)
    has_null_ts = col("last_micros").isNull()
    return (
        id_stats.join(last_seen.filter(is_inactive), "id", "left")
        .groupBy(_FILE_KEY)
        .agg(
            F.sum("rows").alias("rows_before"),
            F.sum(when(is_inactive, col("rows")).otherwise(0)).alias("rows_erased"),
            collect_set(when(is_inactive, col("id"))).alias("ids"),
            collect_set(when(is_inactive & has_null_ts, col("id"))).alias(
                "unstamped_ids"
            ),
        )
    )


def _list_table_files(spark: SparkSession, table_path: str) -> Iterator[DataFrame]:
    parent, name = posixpath.split(Storage(spark, table_path).full_name())
    location = name.removesuffix(".parquet")
    if Storage(spark, table_path).exists() and Storage(spark, table_path).is_file():
        yield spark.range(1).select(
            *map(lit, (location, resolve_task_uri(spark, parent), name))
        )
    else:
        yield _list_files(spark, f"{parent}/{name}", location)
    if Storage(spark, parent).exists(name + HISTORY_SUFFIX):
        yield _list_files(
            spark, f"{parent}/{name}{HISTORY_SUFFIX}", location + HISTORY_SUFFIX
        )


def _list_files(spark: SparkSession, path: str, location: str) -> DataFrame:
    files = list_bucket_objects(spark, path, versions=True).filter(is_parquet_key())
    return files.withColumn("location", lit(location)).select(_FILE_KEY)


def _extract_ids_and_timestamps(batch: pa.RecordBatch) -> pa.Table:
    def as_int64(name: str, dtype: pa.DataType) -> pa.Array:
        values = batch[name] if name in batch.column_names else pa.nulls(len(batch))
        return values.cast(
            options=pc.CastOptions(dtype, allow_time_truncate=True)
        ).view(pa.int64())

    ids = as_int64("partnership_id", pa.int64())
    micros = as_int64("ingestion_ts", _TIMESTAMP_TYPE)
    return pa.table({"id": ids, "micros": micros, "unstamped": micros.is_null()})


def _scan_id_stats(batches: Batches) -> Iterator[tuple]:
    """Yield row counts and latest timestamps per file and id, counting null timestamps separately.

    Decodes all columns so that corrupt pages fail the scan rather than a partly finished rewrite.
    """
    for row, source in open_object_files(batches):
        file_key = [row[name] for name in _FILE_KEY]
        yield *file_key, None, 0, None
        with opened(row["object_key"], source) as file:
            for batch in file.iter_batches(_ROW_GROUP_SIZE, use_threads=False):
                groups = _extract_ids_and_timestamps(batch).group_by(
                    ["id", "unstamped"], use_threads=False
                )
                for stats in groups.aggregate(
                    [([], "count_all"), ("micros", "max")]
                ).to_pylist():
                    yield *file_key, stats["id"], stats["count_all"], stats[
                        "micros_max"
                    ]


def _rewrite_without_ids(
    plan: DataFrame, ids_col: str, only_unstamped: bool
) -> DataFrame:
    """Rewrite each affected file without the ids in ``ids_col``, and read back its row count."""

    def rewrite_files(batches: Batches) -> Iterator[tuple]:
        for row, source in open_object_files(batches):
            files = TaskFiles(row["bucket"])
            key = row["object_key"]
            file = pq.ParquetFile(source)
            inactive_ids = pa.array(row[ids_col], pa.int64())
            with (
                files.writing(key) as sink,
                _create_matching_writer(file, sink) as writer,
            ):
                for batch in file.iter_batches(_ROW_GROUP_SIZE, use_threads=False):
                    id_timestamps = _extract_ids_and_timestamps(batch)
                    erase_mask = pc.is_in(id_timestamps["id"], inactive_ids)
                    erase_mask = (
                        pc.and_(erase_mask, id_timestamps["unstamped"])
                        if only_unstamped
                        else erase_mask
                    )
                    writer.write_batch(
                        batch.filter(pc.invert(erase_mask).combine_chunks())
                    )
            with files.open(key) as written:
                yield *(row[name] for name in _FILE_KEY), pq.read_metadata(
                    written
                ).num_rows

    affected = plan.filter(size(ids_col) > 0).select(*_FILE_KEY, ids_col)
    repartitioned = affected.repartition(
        plan.sparkSession.sparkContext.defaultParallelism, "object_key"
    )
    return map_to_rows(repartitioned, rewrite_files, f"{_FILE_KEY_SCHEMA}, left long")


def _create_matching_writer(
    file: pq.ParquetFile, sink: pa.NativeFile
) -> pq.ParquetWriter:
    """Create a writer that preserves the schema of ``file``, including INT96 timestamps.

    Arrow would otherwise rewrite the timestamps of older Spark files as timezone-naive.
    """
    has_int96 = any(column.physical_type == "INT96" for column in file.schema)
    return pq.ParquetWriter(
        sink, file.schema_arrow, use_deprecated_int96_timestamps=has_int96
    )


def _build_erasure_log(plan: DataFrame, rewritten: DataFrame) -> DataFrame:
    row_counts = (
        plan.join(rewritten, _FILE_KEY, "left")
        .groupBy("location")
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_erased").alias("rows_erased"),
            F.sum(coalesce("left", "rows_before")).alias("rows_after"),
        )
    )
    id_counts = (
        plan.select("location", explode("ids")).distinct().groupBy("location").count()
    )
    partnerships_erased = zeroifnull("count").alias("partnerships_erased")
    log = row_counts.join(id_counts, "location", "left")
    return log.select(
        "location", "rows_before", "rows_erased", partnerships_erased, "rows_after"
    )
