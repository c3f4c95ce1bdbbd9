"""Compare the bucket object queries with results from reading each file in plain Python."""

import io
import json
from collections import defaultdict
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.queries import audits, lake, reports, load_sql_statements
from tests.checks import assert_same_rows, run_sql
from tests.rows import write_tables

PHYSICAL_TYPES = {
    "INT64": "bigint",
    "DOUBLE": "double",
    "BYTE_ARRAY": "string",
    "BOOLEAN": "boolean",
}


@pytest.fixture(scope="module", params=["sf0.01", "awkward"])
def data(request, data_folders) -> str:
    return data_folders[request.param]


@pytest.fixture(scope="module")
def objects(data) -> dict[str, bytes]:
    rows = pq.read_table(f"{data}/lake_objects.parquet").to_pylist()
    return {row["object_key"]: row["content"] for row in rows}


def open_parquet_files(
    objects: dict[str, bytes], folder: str
) -> dict[str, pq.ParquetFile]:
    return {
        key: pq.ParquetFile(io.BytesIO(content))
        for key, content in objects.items()
        if key.startswith(f"{folder}/") and key.endswith(".parquet")
    }


def read_parquet_rows(objects: dict[str, bytes], folder: str) -> list[dict]:
    return [
        row
        for file in open_parquet_files(objects, folder).values()
        for row in file.read().to_pylist()
    ]


def test_compacted_table_contains_all_source_rows(spark, data, objects):
    def flatten_row(row: dict) -> tuple:
        account, counters = row.get("clientAccount") or {}, row.get("counters")
        if counters is not None:
            ordered = [
                c and {"source": c["source"], "count": c["count"]} for c in counters
            ]
            counters = json.dumps(ordered, separators=(",", ":"), ensure_ascii=False)
        fee = row.get("monthly_fee")
        return (
            *map(row.get, ("firm_id", "ingestion_ts", "partnership_id")),
            *map(account.get, ("tradeName", "region")),
            *(
                row.get("active"),
                fee if fee is None else float(fee),
                row.get("note"),
                counters,
            ),
        )

    expected = [flatten_row(row) for row in read_parquet_rows(objects, "status")]
    assert_same_rows(lake.compact_status_lake(spark, data), expected)


def test_receipts_count_files_and_rows(spark, data, objects):
    expected = []
    for folder in ("status", "invoices", "payroll"):
        file_count = len(open_parquet_files(objects, folder))
        row_count = len(read_parquet_rows(objects, folder))
        expected.append(
            (folder, file_count, row_count, f"{folder}_grouped" if row_count else None)
        )
    assert_same_rows(lake.compact_folders_with_receipts(spark, data), expected)


def test_report_from_lake_files_matches_reference_sql(spark, data, objects, tmp_path):
    tables_dir = write_tables(
        tmp_path, status_snapshots=read_parquet_rows(objects, "status")
    )
    expected = run_sql(tables_dir, load_sql_statements()["daily_counters"])
    assert_same_rows(reports.daily_counters_from_lake(spark, data), expected)


def test_schema_drift_lists_leaf_columns_from_parquet_footers(spark, data, objects):
    row_counts_by_leaf = defaultdict(dict)
    for key, file in open_parquet_files(objects, "status").items():
        for leaf in file.schema:
            is_timestamp = leaf.logical_type.type == "TIMESTAMP"
            data_type = (
                "timestamp"
                if is_timestamp
                else PHYSICAL_TYPES.get(leaf.physical_type, "other")
            )
            row_counts_by_leaf[leaf.path.replace(".list.element", "[]"), data_type][
                key
            ] = file.metadata.num_rows
    expected = [
        (*leaf, len(counts), sum(counts.values()), min(counts))
        for leaf, counts in row_counts_by_leaf.items()
    ]
    assert_same_rows(audits.lake_schema_drift(spark, data), expected)


def test_object_audit_classifies_every_object(spark, data, objects):
    def classify_object(key: str, content: bytes) -> tuple[int | None, str]:
        if not key.endswith(".parquet"):
            return None, "stray"
        try:
            rows = pq.ParquetFile(io.BytesIO(content)).read().to_pylist()
        except (pa.ArrowException, OSError):
            return None, "unreadable"
        timestamps = [row.get("ingestion_ts") for row in rows]
        if not rows or None in timestamps:
            return len(rows), "unstamped" if rows else "empty"
        local_times = [ts.astimezone(ZoneInfo("Europe/Madrid")) for ts in timestamps]
        key_matches = all(
            key.endswith(f"/{ts:%Y%m%d}/{int(ts.timestamp())}_0.parquet")
            for ts in local_times
        )
        return len(rows), "ok" if key_matches else "misfiled"

    expected = [
        (key, len(content), *classify_object(key, content))
        for key, content in objects.items()
    ]
    assert {"ok", "stray", "unreadable", "empty", "misfiled"} <= {
        row[3] for row in expected
    }
    assert_same_rows(audits.lake_object_audit(spark, data), expected)
