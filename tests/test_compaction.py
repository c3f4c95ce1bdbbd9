"""Compaction tests using files on disk. The corrupt files are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tallyhouse import schemas
from tallyhouse.audits.lake import audit_objects
from tallyhouse.plans.compaction import CompactionReceipt, compact, compact_folder
from tallyhouse.plans.ingest import ingest, open_lake
from tallyhouse.session import materialize
from tallyhouse.sources.bucket import list_bucket_objects
from tallyhouse.sources.folders import read_objects
from tests.checks import assert_same_rows, collect_tuples
from tests.rows import (
    A,
    utc_ts,
    read_files,
    make_dataframe,
    to_parquet_bytes,
    make_record,
    make_response,
    make_snapshot,
    write_files,
)

TWO_ROW_PARQUET = to_parquet_bytes(
    [make_snapshot(name, "03-09 06:00", [(A, 1)]) for name in ("Alba", "Brisa")]
)
FILES = {
    "status/20240308/1709877600_0.parquet": TWO_ROW_PARQUET,
    "status/20240309/retry/1709964000_0.parquet": TWO_ROW_PARQUET,
    "status/a+b copia ñ 100%.parquet": TWO_ROW_PARQUET,
    "status/20240309/notes.txt": b"not a table",
    "status/20240309/1709964001_0.parquet.upload": TWO_ROW_PARQUET[:50],
    "status_grouped/stopped_tmp.parquet": TWO_ROW_PARQUET[:50],
}


@pytest.fixture
def bucket(tmp_path) -> str:
    return write_files(tmp_path / "my bucket", FILES)


def read_compacted(spark, bucket):
    return spark.read.parquet(f"{bucket}/status_grouped").drop("batch_date")


def test_bucket_listing_includes_files_of_any_name_or_size(spark, tmp_path):
    files = {
        **FILES,
        "status/_a/.b/c/d/_e.parquet": TWO_ROW_PARQUET,
        "status/z.parquet": b"",
        "top": b"",
    }
    audit_rows = audit_objects(
        list_bucket_objects(spark, write_files(tmp_path, files))
    ).collect()
    assert {row.object_key: row.size_bytes for row in audit_rows} == {
        k: len(v) for k, v in files.items()
    }
    assert {row.object_key: row.verdict for row in audit_rows}[
        "status/z.parquet"
    ] == "unreadable"


def test_compaction_includes_hidden_files(spark, tmp_path):
    keys = ["a.parquet", "_retry/b.parquet", "_c.parquet", ".d/.e.parquet"]
    bucket = write_files(tmp_path, {f"status/{key}": TWO_ROW_PARQUET for key in keys})
    assert compact_folder(spark, bucket, "status").files_read == 4
    assert read_compacted(spark, bucket).count() == 8


def test_compaction_is_recursive_and_preserves_duplicates_and_inputs(spark, bucket):
    inputs = read_files(f"{bucket}/status")
    for _ in range(2):
        receipt = compact_folder(spark, bucket, "status")
        assert receipt == CompactionReceipt("status", 3, 6, "status_grouped")
    assert read_files(f"{bucket}/status") == inputs
    assert (
        pq.read_table(f"{bucket}/status_grouped").num_rows
        == read_compacted(spark, bucket).count()
        == 6
    )
    assert not [
        name for name in read_files(bucket) if "_temporary" in name or "draft" in name
    ]


def test_single_file_output_has_fixed_name_and_is_overwritten(spark, tmp_path):
    for i in range(2):
        bucket = write_files(tmp_path, {f"status/{i}.parquet": TWO_ROW_PARQUET})
        receipt = compact_folder(spark, bucket, "status", single_file=True)
    assert receipt.file_path == "status_grouped/single.parquet"
    assert list(read_files(tmp_path / "status_grouped")) == ["single.parquet"]
    assert pq.read_table(tmp_path / receipt.file_path).num_rows == 4


def test_single_file_output_concatenates_sorted_parts_in_order(
    spark, tmp_path, many_partitions
):
    timestamps = [f"03-0{day} 0{hour}:00" for hour in (8, 6, 7) for day in (9, 2, 5, 1)]
    rows = [make_snapshot("Alba", ts, [(A, 1)]) for ts in timestamps]
    bucket = write_files(tmp_path, {"status/a.parquet": to_parquet_bytes(rows)})
    receipt = compact_folder(spark, bucket, "status", single_file=True)
    output_file = pq.ParquetFile(tmp_path / receipt.file_path)
    actual = output_file.read()["ingestion_ts"].to_pylist()
    assert len(set(actual)) == len(actual) == len(rows) and actual == sorted(actual)
    assert output_file.num_row_groups > 1


def test_only_partitions_with_changed_files_are_rewritten(spark, tmp_path):
    def write_and_compact(**files: list[str | None]) -> dict[str, str]:
        for name, timestamps in files.items():
            rows = [make_snapshot("Alba", ts, [(A, 1)]) for ts in timestamps]
            write_files(tmp_path, {f"status/{name}.parquet": to_parquet_bytes(rows)})
        receipt = compact_folder(spark, str(tmp_path), "status")
        assert (
            pq.read_table(tmp_path / "status_grouped").num_rows
            == receipt.records_processed
        )
        paths = (tmp_path / "status_grouped").glob("*/*.parquet")
        return {path.parent.name.partition("=")[2]: path.name for path in paths}

    first = write_and_compact(a=["03-01 06:00", "03-01 23:30"], b=["03-05 06:00"])
    second = write_and_compact(b=["03-02 06:00", None])
    assert sorted(first) == ["20240301", "20240302", "20240305"]
    assert sorted(second) == ["20240301", "20240302", "unstamped"]
    assert (
        second["20240301"] == first["20240301"]
        and second["20240302"] != first["20240302"]
    )


def test_ids_keep_precision_when_another_file_stores_them_as_doubles(spark, tmp_path):
    def write_ids(name: str, *ids) -> str:
        rows = [{"partnership_id": partnership_id} for partnership_id in ids]
        return write_files(tmp_path, {f"status/{name}.parquet": to_parquet_bytes(rows)})

    write_ids("whole", 2**53 + 1)
    compact_folder(spark, write_ids("doubles", 7.0, None), "status")
    assert_same_rows(read_compacted(spark, tmp_path), [(2**53 + 1,), (7,), (None,)])
    with pytest.raises(PythonException, match="Cannot read status/fraction.parquet"):
        compact_folder(spark, write_ids("fraction", 7.5), "status")


@pytest.mark.parametrize(
    "damaged",
    [TWO_ROW_PARQUET[:-9], TWO_ROW_PARQUET[:4] + bytes(60) + TWO_ROW_PARQUET[64:], b""],
    ids=["cut off", "pages", "empty"],
)
def test_corrupt_file_fails_compaction_and_preserves_previous_table(
    spark, tmp_path, damaged
):
    bucket = write_files(tmp_path, FILES)
    compact_folder(spark, bucket, "status")
    write_files(tmp_path, {"status/damaged.parquet": damaged})
    before = read_files(bucket)
    with pytest.raises(PythonException, match="Cannot read status/damaged.parquet"):
        compact_folder(spark, bucket, "status")
    assert read_files(bucket) == before
    assert read_compacted(spark, bucket).count() == 6


def test_folders_without_rows_produce_no_output(spark, tmp_path):
    empty_parquet = to_parquet_bytes(pa.table({"n": pa.array([], pa.int64())}))
    bucket = write_files(tmp_path, {"payroll/1.parquet": empty_parquet})
    assert compact_folder(spark, bucket, "payroll") == CompactionReceipt(
        "payroll", 1, 0, None
    )
    assert compact_folder(spark, bucket, "absent") == CompactionReceipt(
        "absent", 0, 0, None
    )
    assert list(read_files(bucket)) == ["payroll/1.parquet"]


def test_drifted_schemas_are_merged_by_name(spark, tmp_path):
    ts = utc_ts("03-09 06:00:00.123456")
    nanoseconds = pa.array([int(ts.timestamp()) * 10**9 + 123_456_789], pa.int64())
    drifted_batches = [
        [
            {
                "n": 0,
                "fee": 90,
                "counters": [{"source": A, "count": 1}],
                "account": {"name": "a"},
            }
        ],
        [
            {
                "n": 1,
                "fee": 0.5,
                "counters": [{"count": 2, "source": A}],
                "account": None,
            }
        ],
        [{"n": 2, "fee": None, "counters": [], "account": {"region": "Sur"}}],
        [{"n": 3, "tags": ["x"], "code": 7, "stamp": ts}],
        pa.table(
            {
                "n": pa.array([4], pa.int8()),
                "code": pa.array(["x7"]).dictionary_encode(),
                "stamp": nanoseconds.cast(pa.timestamp("ns", "Europe/Madrid")),
                "never_set": [None],
            }
        ),
    ]
    files = {
        f"status/{n}.parquet": to_parquet_bytes(rows)
        for n, rows in enumerate(drifted_batches)
    }
    compact_folder(spark, write_files(tmp_path, files), "status")
    columns = [
        "fee",
        "counters.count",
        "account.name",
        "account.region",
        "tags",
        "code",
        "stamp",
    ]
    assert_same_rows(
        read_compacted(spark, tmp_path).select("n", *columns, "never_set"),
        [
            (0, 90.0, [1], "a", None, None, None, None, None),
            (1, 0.5, [2], None, None, None, None, None, None),
            (2, None, [], None, "Sur", None, None, None, None),
            (3, None, None, None, None, ["x"], "7", ts, None),
            (4, None, None, None, None, None, "x7", ts, None),
        ],
    )


def test_conflicting_nested_and_primitive_types_fail_compaction(spark, tmp_path):
    flat_parquet = to_parquet_bytes([{"counters": "none"}])
    bucket = write_files(
        tmp_path,
        {"status/1.parquet": TWO_ROW_PARQUET, "status/2.parquet": flat_parquet},
    )
    with pytest.raises(PythonException, match="Cannot read status/"):
        compact_folder(spark, bucket, "status")
    assert not (tmp_path / "status_grouped").exists()


def test_columns_that_differ_in_case_are_both_kept(spark, tmp_path):
    files = {
        "status/1.parquet": to_parquet_bytes([{"note": "a", "inner": {"x": 1}}]),
        "status/2.parquet": to_parquet_bytes([{"Note": "b", "inner": {"X": 2}}]),
    }
    compact_folder(spark, write_files(tmp_path, files), "status")
    rows = collect_tuples(
        read_compacted(spark, tmp_path).select("*", "inner.*").drop("inner")
    )
    assert sorted(tuple(filter(None, row)) for row in rows) == [("a", 1), ("b", 2)]


def test_merges_loose_files_and_lake_table_in_same_folder(spark, bucket):
    lake = open_lake(spark, f"{bucket}/status")
    for response_id, name in enumerate(["superseded", "Cedro"]):
        response = make_response(response_id, "03-10 06:00", [make_record(name)])
        ingest(make_dataframe(spark, [response], schemas.RESPONSE), lake)
    assert compact_folder(spark, bucket, "status").files_read == 4
    name_counts_df = (
        read_compacted(spark, bucket).groupBy("clientAccount.tradeName").count()
    )
    assert_same_rows(name_counts_df, [("Alba", 3), ("Brisa", 3), ("Cedro", 1)])


def test_objects_excluded_by_key_filter_are_not_opened(spark, tmp_path):
    bucket = write_files(
        tmp_path, {"status/1.parquet": TWO_ROW_PARQUET, "status/huge.log": b""}
    )
    objects_df = materialize(list_bucket_objects(spark, bucket))
    (tmp_path / "status/huge.log").rename(tmp_path / "elsewhere.log")
    assert (
        compact(read_objects(objects_df, "status"), bucket, "status").records_processed
        == 2
    )
