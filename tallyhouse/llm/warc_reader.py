"""Read gzipped WARC archives in byte-range splits, so a large archive can be read in parallel.

Each task scans its split for the gzip magic bytes, validates each candidate by decoding it, and
reads the records that start in the split, even if they extend past its end.
"""

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from tallyhouse.llm.tasks import map_rows
from tallyhouse.llm.warc_writer import GZIP_WINDOW, payload_digest
from tallyhouse.session import materialize
from tallyhouse.sources.bucket import list_bucket_objects
from tallyhouse.task_files import TaskFiles

DAMAGED = "damaged"

_RECORD_SCHEMA = (
    "archive string, offset long, record_type string, url string, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, payload_bytes long, payload_digest string"
)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 13
# Maximum size in bytes of a stored (uncompressed) deflate block.
_STORED_BLOCK = 65535


class DamagedArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing one WARC record."""


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = 32 << 20, strict: bool = True
) -> DataFrame:
    """Recursively read the ``*.warc.gz`` files under ``folder`` into one row per record.

    Each row has the record's ``archive``, ``offset``, ``record_type``, ``url``, ``headers`` and
    ``http_headers`` (both keyed by lowercase name), and ``payload``. ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1) describe the full payload: they are computed from it, or taken
    from the headers for revisit records. An empty archive produces no rows.

    Corrupt data fails the read. With ``strict=False``, it instead produces a ``damaged`` row with
    no payload, whose ``payload_bytes`` is the number of archive bytes skipped. Two corrupt regions
    within 64 KB of each other are reported as one, including the records between them.
    """
    files = list_bucket_objects(spark, folder).filter(
        col("object_key").endswith(".warc.gz")
    )
    last_byte = greatest(col("size_bytes") - 1, lit(0))
    split_starts = explode(sequence(lit(0), last_byte, lit(range_bytes)))
    splits = materialize(
        files.select("bucket", "object_key", split_starts.alias("start"))
    )

    def read_splits(rows: Iterator[tuple]) -> Iterator[tuple]:
        for uri, name, start in rows:
            with TaskFiles(uri).open(name) as file:
                reader = _ArchiveReader(name, file, strict)
                for offset, headers, block in reader.owned(start, start + range_bytes):
                    yield name, offset, *_parse_record(headers, block)

    partitioned = splits.repartitionByRange(
        max(splits.count(), 1), "object_key", "start"
    )
    return map_rows(partitioned, read_splits, _RECORD_SCHEMA)


class _ArchiveReader:
    def __init__(self, name: str, file: pa.NativeFile, strict: bool = True):
        self._name = name
        self._file = file
        self._size = file.size()
        self._strict = strict
        self._buffer, self._buffer_start = b"", 0

    def owned(self, start: int, end: int) -> Iterator[tuple[int, dict, bytes | None]]:
        """Yield the offset, headers and content block of each record that starts in the split.

        The next split cannot validate a record boundary shortly before corrupt data. Any records
        it skips for that reason are read here, so every byte belongs to exactly one split. The
        block is ``None`` for a corrupt region.
        """
        end = min(end, self._size)
        offset = self._first_start(start, end) if start else 0
        if offset >= end:
            return
        stop_offset = self._first_start(end, self._size)
        while offset < stop_offset:
            try:
                headers, block, next_offset = self._record(offset)
            except DamagedArchiveError:
                if self._strict:
                    raise
                block, next_offset = None, self._first_start(offset + 1, stop_offset)
                headers = {
                    "warc-type": DAMAGED,
                    "content-length": str(next_offset - offset),
                }
            yield offset, headers, block
            offset = next_offset

    def _first_start(self, start: int, end: int) -> int:
        """Return the first validated record boundary in the range, or ``end`` if there is none."""
        return next(filter(self._starts_records, self._magic(start, end)), end)

    def _magic(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _FEED_BYTES):
            data = self._read(
                offset, min(_FEED_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def _starts_records(self, offset: int) -> bool:
        """Return whether records decode from ``offset`` for more than a stored block, or to EOF.

        An archive nested in a payload can also decode as valid records, but never for that long.
        """
        limit = min(offset + _STORED_BLOCK + 1, self._size)
        try:
            while offset < limit:
                offset = self._record(offset)[2]
        except DamagedArchiveError:
            return False
        return True

    def _record(self, offset: int) -> tuple[dict, bytes, int]:
        """Decode the record at ``offset`` and return its headers, block and the next offset."""
        inflater = zlib.decompressobj(GZIP_WINDOW)
        data = bytearray()
        position = offset
        try:
            while (
                not inflater.eof
                and position < self._size
                and _VERSION_PREFIX.startswith(data[:5])
            ):
                chunk = self._read(position, _FEED_BYTES)
                data += inflater.decompress(chunk)
                position += len(chunk)
        except zlib.error as error:
            raise DamagedArchiveError(f"{self._name} at {offset}: {error}") from error
        headers, body = _split_headers(bytes(data))
        if not (
            inflater.eof
            and data.startswith(_VERSION_PREFIX)
            and _parse_content_length(headers) == len(body) - 4
        ):
            raise DamagedArchiveError(f"{self._name} at {offset}: not one whole record")
        return headers, body[:-4], position - len(inflater.unused_data)

    def _read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self._size)
        if offset < self._buffer_start or end > self._buffer_start + len(self._buffer):
            self._buffer_start = offset
            self._buffer = self._file.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
        return self._buffer[offset - self._buffer_start : end - self._buffer_start]


def _parse_record(headers: dict, block: bytes | None) -> tuple:
    if block is None:
        return DAMAGED, None, {}, {}, None, _parse_content_length(headers), None
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers(block) if is_http else ({}, block)
    record_type = headers.get("warc-type")
    url = headers.get("warc-target-uri")
    if record_type == "revisit":
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        return (
            record_type,
            url,
            headers,
            http_headers,
            payload,
            _parse_content_length(http_headers),
            digest,
        )
    return (
        record_type,
        url,
        headers,
        http_headers,
        payload,
        len(payload),
        payload_digest(payload),
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its parsed headers and body, skipping the start line."""
    head, *body_parts = _HEADER_END_PATTERN.split(message, maxsplit=1)
    lines = _HEADER_FOLD_PATTERN.sub(" ", head.decode(errors="replace")).split("\n")[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, b"".join(
        body_parts
    )


def _parse_content_length(headers: dict[str, str]) -> int | None:
    text = headers.get("content-length", "")
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None
