import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from tallyhouse.llm.warc_reader import (
    DamagedArchiveError,
    _ArchiveReader,
    read_archives,
)
from tallyhouse.llm.warc_writer import write_archives
from tests.checks import assert_same_rows
from tests.llm.corpora import make_df, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def member(block: bytes, level: int = 6) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_blocks_by_range(
    data: bytes, range_bytes: int, strict: bool = True
) -> list[bytes | None]:
    reader = _ArchiveReader("archive", pa.BufferReader(data), strict)
    range_starts = range(0, len(data), range_bytes)
    return [
        block
        for start in range_starts
        for _, _, block in reader.owned(start, start + range_bytes)
    ]


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_pages_round_trip(spark, tmp_path, min_bytes):
    large_body = random.Random(0).randbytes(300_000).hex()
    bodies = [
        None,
        "",
        "é😀",
        "é😀",
        "é😀",
        "abc",
        "abc",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        large_body,
    ]
    rows = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    rows += [
        rows[4],
        (None, None, "é😀"),
        (20, "http://a.test/\r\nWARC-Type: x", "lone"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGE_SCHEMA), "payload", "content"
    )
    write_archives(pages_df, str(tmp_path / "a b"), min_bytes)
    records = read_archives(spark, str(tmp_path / "a b"), range_bytes=100_000).collect()

    def build_expected_fields(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        canonical_id = max(
            other_id or 0 for other_id, _, body in rows if (body or "") == (html or "")
        )
        is_revisit = len(payload) >= min_bytes and page_id != canonical_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_fields = (
            ("revisit", str(canonical_id), b"")
            if is_revisit
            else ("response", None, payload)
        )
        return (
            None if page_id is None else str(page_id),
            len(payload),
            digest,
            *type_fields,
        )

    def extract_fields(row) -> tuple:
        type_fields = row.record_type, row.headers.get("refers-to-page-id"), row.payload
        return (
            row.headers.get("page-id"),
            row.payload_bytes,
            row.payload_digest,
            *type_fields,
        )

    assert_same_rows(
        list(map(extract_fields, records)),
        [build_expected_fields(page_id, html) for page_id, _, html in rows],
    )
    response_ids = {
        row.headers["warc-record-id"]
        for row in records
        if row.record_type == "response"
    }
    assert {row.headers.get("warc-refers-to") for row in records} - {
        None
    } <= response_ids
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"WARC-Record-ID") == len(rows)


@pytest.mark.parametrize("size", [1, 2, 57, 1000])
def test_each_record_is_read_by_exactly_one_range(size):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        b"text",
        gzip.compress(b"not a record"),
        b"last",
    ]
    assert (
        read_blocks_by_range(b"".join(member(block, level=0) for block in blocks), size)
        == blocks
    )


@pytest.mark.parametrize("inner_records", [2, 300])
def test_archive_nested_in_payload_is_not_parsed_as_records(inner_records):
    rng = random.Random(0)
    nested_archive = b"".join(member(rng.randbytes(500)) for _ in range(inner_records))
    blocks = [b"first", nested_archive, b"between", nested_archive]
    data = b"".join(member(block, level=0) for block in blocks)
    assert read_blocks_by_range(data, len(nested_archive) // 3) == blocks


@pytest.mark.parametrize("size", [40, 90, 10_000])
def test_strict_read_fails_on_corruption_regardless_of_range_boundaries(size):
    members = [member(b"record %d" % i) for i in range(4)]
    for corrupt_index in range(4):
        # Deliberately corrupted for the test.
        data = b"".join(
            gzip_member[:-9] if i == corrupt_index else gzip_member
            for i, gzip_member in enumerate(members)
        )
        with pytest.raises(DamagedArchiveError):
            read_blocks_by_range(data, size)


@pytest.mark.parametrize("size", [1, 40, 90, 10_000])
def test_lenient_read_loses_only_corrupt_record(size):
    blocks = [b"record %d" % i for i in range(5)]
    for corrupt_block in blocks:
        # Deliberately corrupted for the test.
        data = b"".join(
            member(block)[: -9 if block == corrupt_block else None] for block in blocks
        )
        expected = [None if block == corrupt_block else block for block in blocks]
        assert read_blocks_by_range(data, size, strict=False) == expected


def test_lenient_read_reports_corruption_offset_and_length(spark, tmp_path):
    rng = random.Random(0)
    blocks = [rng.randbytes(30_000) for _ in range(12)]
    valid_prefix, valid_suffix = (
        b"".join(map(member, part)) for part in (blocks[:7], blocks[7:])
    )
    # Deliberately corrupted for the test. The corrupt bytes span multiple ranges.
    (tmp_path / "a.warc.gz").write_bytes(
        valid_prefix + rng.randbytes(120_000) + valid_suffix
    )
    rows = (
        read_archives(spark, str(tmp_path), 50_000, strict=False)
        .sort("offset")
        .collect()
    )
    assert [row.payload for row in rows] == [*blocks[:7], None, *blocks[7:]]
    corrupt_row = rows[7]
    assert (corrupt_row.record_type, corrupt_row.offset) == (
        "damaged",
        len(valid_prefix),
    )
    assert corrupt_row.payload_bytes == 120_000


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_df(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    assert not read_archives(spark, str(tmp_path / "out")).collect()
