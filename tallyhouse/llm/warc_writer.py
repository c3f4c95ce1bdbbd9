"""Write pages as WARC 1.1 archives with one gzip member per record and deduplicated payloads."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, struct, unhex

from tallyhouse.llm.tasks import map_rows
from tallyhouse.task_files import TaskFiles, resolve_new_folder_uri

# Extension headers that link a record to its source row.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

GZIP_WINDOW = 16 + zlib.MAX_WBITS

# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    compression_level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: pages with the largest ``page_id`` become response
    records and the others become revisit records referring to them. Null IDs sort lowest. A null
    URL is written as ``about:blank``, and characters not allowed in a header are percent-encoded.
    Other columns are ignored.

    Each task writes one archive. The Parquet manifest ``_archives`` is committed last.
    """
    files = TaskFiles(resolve_new_folder_uri(pages.sparkSession, folder))
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        hashed.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("page"), F.count("*").alias("copies")
        )
        .filter("copies > 1")
        .selectExpr(
            "content", "page.page_id AS original_id", "page.url AS original_url"
        )
    )

    def write_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        if (first := next(records, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():07d}.warc.gz"
        count = 0
        with files.writing(name) as archive:
            for count, record in enumerate(chain([first], records), start=1):
                archive.write(
                    zlib.compress(
                        _record(date, *record), compression_level, GZIP_WINDOW
                    )
                )
        yield name, count

    # Nothing downstream needs duplicates co-located, so Spark can split skewed keys in this join.
    manifest = map_rows(
        hashed.join(originals, "content", "left"),
        write_partition,
        "name string, records long",
    )
    manifest.write.parquet(f"{folder}/_archives")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(
    date: str,
    content_hash: bytes,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(date, content_hash, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        PAGE_ID: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                date, content_hash, original_id, original_url
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(original_url),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original_id,
        }
    return _format_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _make_record_id(*key_parts) -> str:
    """Build a deterministic ID, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", punctuation)
