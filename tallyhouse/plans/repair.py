"""Restore a bucket's missing and corrupt batch files from the raw responses."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json, transform, unix_micros

from tallyhouse.functions.batches import batch_key
from tallyhouse.operators.records import parse_typed_records
from tallyhouse.operators.responses import get_latest_batches
from tallyhouse.operators.tasks import Batches, map_to_rows
from tallyhouse.plans.ingest import STATUS_FOLDER
from tallyhouse.schemas import OTHER_KEYS
from tallyhouse.session import materialize, staged
from tallyhouse.sinks.batch_files import TIMESTAMP_TYPE, build_batch_table
from tallyhouse.sources.parquet_objects import UnreadableObjectError, opened
from tallyhouse.task_files import TaskFiles, resolve_task_uri

CREATED = "created"
KEPT = "kept"
REPLACED = "replaced"

_RECEIPT_SCHEMA = "file_path string, response_id long, action string, records long, counter_entries long"


def repair_lake(
    responses: DataFrame, bucket: str, folder: str = STATUS_FOLDER
) -> DataFrame:
    """Ensure that each batch of ``responses`` has a valid Parquet file at its key in ``bucket``.

    A file is ``kept`` if it is readable and its row count and timestamps match the batch. Otherwise
    it is ``created`` or ``replaced`` atomically. Nothing else is modified, so an interrupted repair
    is safe to rerun. Returns one receipt per batch, with counts read from its file.
    """
    spark = responses.sparkSession
    uri = resolve_task_uri(spark, bucket)
    num_partitions = spark.sparkContext.defaultParallelism
    batches = get_latest_batches(responses).withColumns(
        {
            "file_path": batch_key(folder, "firm_id", "ingestion_ts"),
            "micros": unix_micros("ingestion_ts"),
        }
    )

    def validate_files(arrow_batches: Batches) -> Iterator[tuple]:
        files = TaskFiles(uri)
        for key, response_id, record_count, micros in _iter_rows(arrow_batches):
            table = (
                _try_read_parquet(files, key) if (exists := files.exists(key)) else None
            )
            if table is not None and _matches_batch(table, record_count, micros):
                yield key, response_id, KEPT, *_count_records_and_entries(table)
            else:
                yield key, response_id, REPLACED if exists else CREATED, None, None

    def restore_files(arrow_batches: Batches) -> Iterator[tuple]:
        files = TaskFiles(uri)
        for key, response_id, action, firm_id, micros, records in _iter_rows(
            arrow_batches
        ):
            with files.writing(key) as file:
                pq.write_table(build_batch_table(records, firm_id, micros), file)
            yield key, response_id, action, *_count_records_and_entries(
                _try_read_parquet(files, key, ["counters"])
            )

    # Stage the repair plan before modifying any file, so a retried task reports the same action.
    expected = batches.select("file_path", "response_id", "record_count", "micros")
    with staged(
        spark,
        map_to_rows(
            expected.repartition(num_partitions), validate_files, _RECEIPT_SCHEMA
        ),
    ) as plan:
        is_kept = col("action") == KEPT
        to_repair = batches.join(
            plan.filter(~is_kept).select("file_path", "action"), "file_path"
        )
        records = transform(
            parse_typed_records(),
            lambda row: row.withField(OTHER_KEYS, to_json(row[OTHER_KEYS])),
        )
        columns = "file_path", "response_id", "action", "firm_id", "micros"
        parsed = to_repair.repartition(num_partitions).select(
            *columns, records.alias("records")
        )
        restored = map_to_rows(parsed, restore_files, _RECEIPT_SCHEMA)
        return materialize(restored.union(plan.filter(is_kept)))


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    """Iterate over rows as tuples. Lists stay Arrow arrays, as one can hold a whole response."""
    return (
        tuple(
            value.values if isinstance(value, pa.ListScalar) else value.as_py()
            for value in row
        )
        for batch in batches
        for row in zip(*batch.columns)
    )


def _try_read_parquet(
    files: TaskFiles, key: str, columns: list[str] | None = None
) -> pa.Table | None:
    """Read a Parquet file, returning None if it is corrupt.

    Storage errors fail the task: a file only counts as corrupt once its bytes have been fetched.
    """
    with files.open(key) as source:
        content = source.read_buffer()
    try:
        with opened(key, pa.BufferReader(content)) as file:
            return file.read(columns, use_threads=False)
    except UnreadableObjectError:
        return None


def _column_or_nulls(table: pa.Table, name: str) -> pa.ChunkedArray | pa.Array:
    index = table.schema.get_field_index(name)
    return table[index] if index >= 0 else pa.nulls(len(table))


def _matches_batch(table: pa.Table, record_count: int, micros: int) -> bool:
    timestamps = _column_or_nulls(table, "ingestion_ts")
    if len(table) != record_count or not pa.types.is_timestamp(timestamps.type):
        return False
    return timestamps.cast(TIMESTAMP_TYPE, safe=False).cast(
        pa.int64()
    ).unique().to_pylist() == [micros]


def _count_records_and_entries(table: pa.Table) -> tuple[int, int]:
    counters = _column_or_nulls(table, "counters")
    is_list = isinstance(counters.type, pa.ListType | pa.LargeListType)
    return len(table), (
        pc.sum(pc.list_value_length(counters), min_count=0).as_py() if is_list else 0
    )
