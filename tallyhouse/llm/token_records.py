"""Store token ids as length-delimited binary records, with an offset index for random access.

A folder contains numbered shards and the Parquet manifest ``shards``, which is committed last.
All integers are little-endian.

``shard-N.records``, per document:
    payload size (u64), its checksum (u32), the payload, its checksum (u32). The payload contains a
    doc_id presence flag (u8), bytes per token id (u8: 2 or 4), the doc_id (i64) and the token ids.
    Checksums are CRC-32, masked so that they remain effective on data with embedded CRCs.

``shard-N.index``, per record:
    its byte offset, its size, and the number of preceding tokens in the shard (i64 each).
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tallyhouse.llm.tasks import (
    arrow_schema,
    to_record_batch,
    map_rows,
    estimate_bucket_count,
    slice_texts_by_size,
)
from tallyhouse.llm.tokens import ID_TYPE, SLICE_BYTES, Encoder, Encoding
from tallyhouse.operators.tasks import Batches
from tallyhouse.task_files import TaskFiles, resolve_new_folder_uri, resolve_task_uri

_SHARD_SCHEMA = "shard long, n_records long, n_tokens long"
_INDEX_ENTRY_SCHEMA = "shard long, offset long, size long, start long"
_RECORD_SCHEMA = "doc_id long, start long, ids binary"

_SIZE = "<Q"
_CHECKSUM = "<I"
_PAYLOAD_HEAD = "<?Bq"
_INDEX_ENTRY = "<qqq"
# Added to the rotated CRC, as in common log and record formats.
_MASK_DELTA = 0xA282EAD8
_READ_BYTES = 4 << 20


class CorruptRecordError(ValueError):
    """Raised when a record or index is truncated or fails checksum validation."""


def write_records(
    docs_df: DataFrame,
    folder: str,
    encoding: Encoding,
    text_bytes_per_shard: int = 64 << 20,
) -> None:
    """Tokenize ``text`` and write one record per row to a new folder, by ascending ``doc_id``.

    Null or empty text encodes to just the end-of-document id. Null doc_ids sort first, and ties
    are broken deterministically. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs_df.sparkSession
    files = TaskFiles(resolve_new_folder_uri(spark, folder))
    schema = arrow_schema(_SHARD_SCHEMA)
    texts_df = docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    num_shards = max(
        estimate_bucket_count(texts_df, text_bytes_per_shard),
        spark.sparkContext.defaultParallelism,
    )

    def write_shard(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        n_records = 0
        offset = 0
        n_tokens = 0
        with (
            files.writing(_shard_file_name(shard, "index")) as index_file,
            files.writing(_shard_file_name(shard, "records")) as records_file,
        ):
            for doc_id, token_ids in _encode_documents(
                chain([first_batch], batches), Encoder(encoding)
            ):
                size = records_file.write(serialize_record(doc_id, token_ids))
                index_file.write(struct.pack(_INDEX_ENTRY, offset, size, n_tokens))
                n_records, offset, n_tokens = (
                    n_records + 1,
                    offset + size,
                    n_tokens + len(token_ids),
                )
        yield to_record_batch([[shard], [n_records], [n_tokens]], schema)

    sort_keys = "doc_id", xxhash64("text")
    sorted_df = texts_df.repartitionByRange(
        num_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(write_shard, _SHARD_SCHEMA).write.parquet(f"{folder}/shards")


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read every record through the index, validating both of its checksums.

    Returns ``doc_id``, ``start`` (the record's global token offset) and ``ids``
    (little-endian unsigned 32-bit). With a seed, only the index is shuffled, and the records are
    fetched in a random order that is reproducible for that seed.
    """
    files = TaskFiles(resolve_task_uri(spark, folder))
    # The unpartitioned window only processes one row per shard.
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    shards_df = manifest_df.select("shard", "n_records", token_offset.alias("before"))
    num_partitions = max(manifest_df.count(), 1)
    shards_df = shards_df.repartitionByRange(num_partitions, "shard")
    if shuffle_seed is None:
        return map_rows(
            shards_df,
            lambda rows: _fetch_records(files, _entries(files, rows)),
            _RECORD_SCHEMA,
        )
    index_df = map_rows(
        shards_df, lambda rows: _entries(files, rows), _INDEX_ENTRY_SCHEMA
    )
    shuffle_key = xxhash64("start", lit(shuffle_seed))
    shuffled_df = index_df.repartitionByRange(
        num_partitions, shuffle_key
    ).sortWithinPartitions(shuffle_key)
    return map_rows(
        shuffled_df, lambda entries: _fetch_records(files, entries), _RECORD_SCHEMA
    )


def serialize_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    byte_width = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    header = struct.pack(_PAYLOAD_HEAD, doc_id is not None, byte_width, doc_id or 0)
    payload = header + token_ids.astype(f"<u{byte_width}").tobytes()
    size = struct.pack(_SIZE, len(payload))
    return size + _checksum(size) + payload + _checksum(payload)


def deserialize_record(record: bytes) -> tuple[int | None, np.ndarray]:
    size = record[:8]
    size_checksum = record[8:12]
    payload = record[12:-4]
    payload_checksum = record[-4:]
    if _checksum(size) != size_checksum or size != struct.pack(_SIZE, len(payload)):
        raise CorruptRecordError("The size of a record is damaged.")
    if _checksum(payload) != payload_checksum:
        raise CorruptRecordError("The payload of a record is damaged.")
    has_doc_id, byte_width, doc_id = struct.unpack_from(_PAYLOAD_HEAD, payload)
    token_ids = np.frombuffer(
        payload, f"<u{byte_width}", offset=struct.calcsize(_PAYLOAD_HEAD)
    )
    return doc_id if has_doc_id else None, token_ids


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def _shard_file_name(shard: int, extension: str) -> str:
    return f"shard-{shard:07d}.{extension}"


def _encode_documents(
    batches: Batches, encoder: Encoder
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for text_slice in slice_texts_by_size(batch["text"], SLICE_BYTES):
            token_ids, offsets = encoder.encode(batch["text"][text_slice])
            yield from zip(
                batch["doc_id"][text_slice].to_pylist(),
                np.split(token_ids, offsets[1:-1]),
            )


def _entries(files: TaskFiles, shards: Iterator[tuple]) -> Iterator[tuple]:
    for shard, n_records, token_offset in shards:
        with files.open(_shard_file_name(shard, "index")) as file:
            index_bytes = file.read()
        if len(index_bytes) != n_records * struct.calcsize(_INDEX_ENTRY):
            raise CorruptRecordError(
                f"The index of shard {shard} does not list {n_records} records."
            )
        for offset, size, start in struct.iter_unpack(_INDEX_ENTRY, index_bytes):
            yield shard, offset, size, token_offset + start


def _fetch_records(files: TaskFiles, entries: Iterator[tuple]) -> Iterator[tuple]:
    for shard, shard_entries in groupby(entries, itemgetter(0)):
        with files.open(_shard_file_name(shard, "records")) as file:
            for range_start, range_end, range_entries in _coalesce_adjacent_entries(
                shard_entries
            ):
                data = file.read_at(range_end - range_start, range_start)
                for _, offset, size, start in range_entries:
                    doc_id, token_ids = deserialize_record(
                        data[offset - range_start : offset - range_start + size]
                    )
                    yield doc_id, start, token_ids.astype(ID_TYPE).tobytes()


def _coalesce_adjacent_entries(
    entries: Iterator[tuple],
) -> Iterator[tuple[int, int, list[tuple]]]:
    """Group entries into contiguous byte ranges that can each be fetched with a single read."""
    range_start, range_end, range_entries = 0, 0, []
    for entry in entries:
        _, offset, size, _ = entry
        if range_entries and (
            offset != range_end or range_end - range_start >= _READ_BYTES
        ):
            yield range_start, range_end, range_entries
            range_entries = []
        range_start = range_start if range_entries else offset
        range_end = offset + size
        range_entries.append(entry)
    yield range_start, range_end, range_entries
