"""Ingestion and daily pipeline tests. All response bodies, valid and malformed, are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.plans import daily_run
from tallyhouse.plans.ingest import IngestReceipt, ingest, open_lake
from tallyhouse.plans.report import ReportOptions, build_carried_rows
from tallyhouse.plans.upkeep import distinct_snapshots
from tallyhouse.sources.tables import read_table
from tests.checks import assert_same_rows, collect_tuples
from tests.rows import (
    ADVERSARIAL_BODIES,
    A,
    utc_ts,
    read_files,
    make_dataframe,
    make_record,
    make_response,
)


@pytest.fixture
def lake(spark, tmp_path):
    return open_lake(spark, str(tmp_path / "status"))


@pytest.fixture
def add(spark, lake):
    return lambda *rows, **options: ingest(
        make_dataframe(spark, rows, schemas.RESPONSE), lake, **options
    )


def names(lake) -> list[str]:
    return sorted(
        name
        for (name,) in collect_tuples(lake.read().select("clientAccount.tradeName"))
    )


def test_batch_has_one_timestamp_and_is_partitioned_by_madrid_date(lake, add):
    records = [
        make_record("Alba", [(A, 5)], ingestion_ts="1999-01-01"),
        make_record("Brisa", active=True),
    ]
    receipt = add(make_response(1, "03-09 23:30", records))
    assert receipt == IngestReceipt(1, 2, 0)
    assert [pq.read_table(folder).num_rows for folder in receipt.folders] == [2]
    batch_metadata = (utc_ts("03-09 23:30"), "20240310", 1710027000)
    df = lake.read().select("ingestion_ts", "batch_date", "batch_epoch", "active")
    assert_same_rows(df, [(*batch_metadata, None), (*batch_metadata, True)])
    assert "total" not in lake.schema.names
    assert len(list(Path(lake.path).glob("*/batch_date=20240310/*.parquet"))) == 1


def read_extra_fields(lake) -> list:
    df = lake.read().orderBy("response_id").selectExpr("to_json(other_keys)")
    return [text and json.loads(text) for (text,) in collect_tuples(df)]


def test_unknown_fields_are_preserved_with_nesting(lake, add):
    extra_fields = {
        "OBJECT<a.b `c`>": [1.5, 2],
        "mixed": [1, {"a": 1}],
        "blank": {},
        "unset": None,
        "Note": "differs in case",
        "firm_id": "theirs",
    }
    account = {"tradeName": "Alba", "seats": {"used": 2}}
    counters = [{"source": A, "count": 1}, {"source": A, "count": 2, "unit": "each"}]
    record = {
        "clientAccount": account,
        "counters": counters,
        "note": "a",
        **extra_fields,
    }
    add(
        make_response(1, "03-09 06:00", [record]),
        make_response(2, "03-09 07:00", [make_record("Alba", [(A, 1)])]),
    )
    nested_extra_fields = {
        "clientAccount": {"seats": {"used": 2}},
        "counters": [None, {"unit": "each"}],
    }
    assert read_extra_fields(lake) == [extra_fields | nested_extra_fields, None]
    df = lake.read().select("firm_id", "note", "counters.count")
    assert_same_rows(df, [(1, "a", [1, 2]), (1, None, [1])])


def test_schema_is_stable_for_extra_fields_of_any_size_depth_or_type(lake, add):
    add(make_response(0, "03-09 00:00", [{"tags": ["a"]}]))
    schema = lake.schema
    values = [
        {f"account {n}": n for n in range(key_count)} for key_count in (200, 201, 5_000)
    ]
    records = [
        {"tags": value} for value in (*values, json.loads("[" * 100 + "]" * 100), "x")
    ]
    records.append(values[-1])
    add(
        *(
            make_response(n, f"03-09 0{n}:00", [record])
            for n, record in enumerate(records, start=1)
        )
    )
    assert lake.schema == schema
    assert read_extra_fields(lake) == [{"tags": ["a"]}, *records]


def test_adversarial_body_does_not_block_other_batches(lake, add):
    responses = [
        make_response(n, "03-09 06:00", body, firm=n)
        for n, body in enumerate(ADVERSARIAL_BODIES)
    ]
    assert (
        add(
            *responses, make_response(9, "03-09 06:00", [make_record("Alba")], firm=9)
        ).batches
        == 4
    )
    assert lake.read().filter("clientAccount.tradeName = 'Alba'").count() == 1
    assert read_extra_fields(lake)[2] == {r"\ud800": 1, r"\udc00": 2, "a": "🌿\\ud800"}


def test_mismatched_json_types_are_not_coerced(lake, add):
    mistyped_record = {
        "monthly_fee": "12d",
        "active": "no",
        "clientAccount": {"tradeName": {"a": 1}},
    }
    integral_body = '{"partnerships": [{"partnership_id": 9007199254740993, "counters": [{"count": 1e3}]}]}'
    add(
        make_response(1, "03-09 06:00", [mistyped_record]),
        make_response(2, "03-09 07:00", integral_body),
    )
    columns = (
        "monthly_fee",
        "active",
        "clientAccount.tradeName",
        "partnership_id",
        "counters.count",
    )
    assert_same_rows(
        lake.read().select(*columns),
        [(None,) * 5, (None, None, None, 2**53 + 1, [1000])],
    )
    assert read_extra_fields(lake) == [mistyped_record, None]


def test_rows_with_unknown_fields_can_be_deduplicated(lake, add):
    add(
        make_response(
            1, "03-09 06:00", [{"a": 1, "b": [2]}, {"b": [2], "a": 1}, {"a": 2}]
        )
    )
    deduplicated_df = distinct_snapshots(lake.read()).selectExpr(
        "to_json(other_keys)", "copies"
    )
    assert_same_rows(deduplicated_df, [('{"a":1,"b":[2]}', 2), ('{"a":2}', 1)])


def test_invalid_value_becomes_null_without_affecting_other_fields(lake, add):
    records = [
        {
            "partnership_id": [1],
            "monthly_fee": "n/a",
            "active": 7,
            "counters": "none",
            "note": "a",
        },
        make_record(
            "Alba",
            [(A, 1.5), (A, 2.0), (A, True)],
            partnership_id=4,
            monthly_fee=9,
            note="b",
        ),
        7,
    ]
    add(make_response(1, "03-09 06:00", records))
    assert_same_rows(
        lake.read().select(
            "partnership_id", "monthly_fee", "active", "counters.count", "note"
        ),
        [
            (None, None, None, None, "a"),
            (4, 9.0, None, [None, 2, None], "b"),
            (None,) * 5,
        ],
    )


def test_duplicate_json_key_keeps_last_value(lake, add):
    add(
        make_response(
            1, "03-09 06:00", '{"partnerships": [{"note": "first", "note": "last"}]}'
        )
    )
    assert collect_tuples(lake.read().select("note")) == [("last",)]


def test_ingest_is_idempotent(lake, add):
    add(make_response(1, "03-09 06:00", [make_record("Alba")]))
    before = read_files(lake.path)
    assert add(make_response(1, "03-09 06:00", [make_record("Alba")])) == IngestReceipt(
        0, 0, 0
    )
    assert read_files(lake.path) == before


def test_newer_response_replaces_only_matching_batch(lake, add):
    add(
        make_response(1, "03-09 06:00:00.5", [make_record("old"), make_record("old")]),
        make_response(2, "03-09 06:00:00.5", [make_record("other firm")], firm=2),
        make_response(3, "03-09 06:00:01", [make_record("next second")]),
        make_response(4, "03-08 06:00", [make_record("other day")]),
    )
    other_partition_files = lake.read(["20240308"]).inputFiles()
    assert add(
        make_response(5, "03-09 06:00:00.7", [make_record("new")])
    ) == IngestReceipt(1, 1, 1)
    add(
        make_response(
            6, "03-09 06:00:00.6", [make_record("landed late, fetched earlier")]
        ),
        make_response(7, "03-09 06:00:00.9", [make_record("failed")], status=500),
    )
    assert names(lake) == ["new", "next second", "other day", "other firm"]
    assert lake.read(["20240308"]).inputFiles() == other_partition_files


@pytest.mark.parametrize(
    "body", ["{}", '{"partnerships": []}', '{"partnerships": null}', "<html>"]
)
def test_strict_ingest_fails_before_any_write(lake, add, body):
    with pytest.raises(ValueError, match="Response 2 is refused"):
        add(
            make_response(1, "03-09 06:00", [{}]),
            make_response(2, "03-09 07:00", body),
            strict=True,
        )
    assert not Path(lake.path).exists()


def test_daily_pipeline_compacts_only_new_partition(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("bucket", "out", "tab")]
    compacted_path = f"{paths[0]}/status_grouped"
    options = ReportOptions(date(2024, 3, 10), sources=[A])

    def run_pipeline(*days: int) -> set[str]:
        responses = [
            make_response(day, f"03-0{day} 06:00", [make_record("Alba", tags=["a"])])
            for day in days
        ]
        daily_run.run_daily_pipeline(
            make_dataframe(spark, responses, schemas.RESPONSE), *paths, options
        )
        return {
            name for name in read_files(compacted_path) if name.endswith(".parquet")
        }

    before = run_pipeline(1, 2)
    after = run_pipeline(9)
    assert before < after and len(after) == 3
    assert pq.read_table(compacted_path).num_rows == 3

    carried_df = build_carried_rows(read_table(spark, compacted_path), options)
    for name in before:
        # Truncate the older files to verify that carry-forward does not read other partitions.
        Path(compacted_path, name).write_bytes(b"")
    assert collect_tuples(carried_df.select("client", "date")) == [
        ("Alba", date(2024, 3, 10))
    ]
