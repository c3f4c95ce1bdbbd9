"""Build small input tables. All names, IDs and response bodies are synthetic test data."""

import io
import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import schemas

A = "banking_reconcile_pending"
SOURCE_B = "invoicing_inbox_new"

_SOURCE_KINDS = {
    "banking_account_sync_error": "fault",
    "invoicing_scan_accountant_consumed": "total",
    "invoicing_purchase_count": "total",
}
CATALOG = [
    {
        "source": source,
        "area": source.split("_")[0],
        "kind": _SOURCE_KINDS.get(source, "backlog"),
    }
    for source in schemas.REPORT_SOURCES
]
QUEUES = sorted(entry["source"] for entry in CATALOG if entry["kind"] == "backlog")

# Well-formed JSON with very deep nesting, or with unpaired surrogates that UTF-8 cannot encode.
ADVERSARIAL_BODIES = [
    *(
        '{"partnerships": [{"%s": %s}]}' % (key, "[" * 950 + "]" * 950)
        for key in ("deep", "note")
    ),
    r'{"partnerships": [{"\ud800": 1, "\udc00": 2, "a": "\ud83c\udf3f\\ud800"}]}',
]


def utc_ts(text: str | None) -> datetime | None:
    """Parse a string like ``03-09 06:00`` as a UTC timestamp in 2024."""
    return text and datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


def entries(counter_pairs: list | None) -> list | None:
    return counter_pairs and [
        pair and {"source": pair[0], "count": pair[1]} for pair in counter_pairs
    ]


def make_record(
    name: str | None, counter_pairs: list | None = None, **extra_fields
) -> dict:
    return {
        "clientAccount": {"tradeName": name},
        "counters": entries(counter_pairs),
        **extra_fields,
    }


def make_snapshot(
    name: str | None,
    stamp: str | None,
    counter_pairs: list | None = None,
    **extra_fields,
) -> dict:
    return {
        **make_record(name, counter_pairs),
        "ingestion_ts": utc_ts(stamp),
        **extra_fields,
    }


def make_response(
    response_id: int, fetched_at: str, body: list | str | None, firm=1, status=200
) -> dict:
    """Build a response row. ``body`` is either a list of records or raw text."""
    return {
        "response_id": response_id,
        "firm_id": firm,
        "fetched_at": utc_ts(fetched_at),
        "http_status": status,
        "body": (
            json.dumps({"partnerships": body, "total": 1})
            if isinstance(body, list)
            else body
        ),
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema=schemas.SNAPSHOT
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def to_parquet_bytes(rows: list[dict] | pa.Table) -> bytes:
    """Serialize rows to Parquet, inferring the schema from the data."""
    buffer = io.BytesIO()
    pq.write_table(
        pa.Table.from_pylist(rows) if isinstance(rows, list) else rows, buffer
    )
    return buffer.getvalue()


def write_files(root: Path, contents: dict[str, bytes]) -> str:
    for relative_path, content in contents.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content)
    return str(root)


def read_files(root: Path | str) -> dict[str, bytes]:
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder``. Omitted tables are empty, except for the catalog."""
    tables.setdefault("counter_sources", CATALOG)
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
