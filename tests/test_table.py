"""Tests for versioned tables: atomic writes, partition updates and schema evolution."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, lit

from tallyhouse.sinks import table as tables
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.versions import ConcurrentWriteError, VersionedFolder
from tallyhouse.storage import Storage
from tests.checks import assert_same_rows
from tests.rows import read_files


def publish_table(df, path: str, partition_by: str | None = None) -> Table:
    table = Table(df.sparkSession, path, partition_by)
    table.replace(df)
    return table


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "a table")


@pytest.fixture
def days(spark):
    return lambda *rows: spark.sql(
        f"FROM VALUES {', '.join(map(str, rows))} AS t(day, n) SELECT *"
    )


def test_replace_overwrites_all_rows_without_affecting_existing_readers(
    spark, path, days
):
    original_df = publish_table(days(("01", 1), ("02", 2)), path).read()
    publish_table(days(("03", 3)), path)
    assert_same_rows(Table(spark, path).read(), [("03", 3)])
    assert_same_rows(original_df, [("01", 1), ("02", 2)])


def test_failed_write_leaves_files_unchanged(spark, path):
    publish_table(spark.range(3), path)
    files_before = read_files(path)
    failing_df = spark.range(9, numPartitions=1).filter(
        assert_true(col("id") < 8).isNull()
    )
    with pytest.raises(SparkRuntimeException):
        publish_table(failing_df, path)
    assert read_files(path) == files_before


def test_uncommitted_files_from_killed_run_are_ignored(spark, path):
    publish_table(spark.range(3), path)
    spark.range(99).write.parquet(f"{path}/v00000002-killed")
    assert Table(spark, path).read().count() == 3
    assert publish_table(spark.range(4), path).read().count() == 4


def test_conflicting_concurrent_write_publishes_nothing(spark, path):
    first_writer = Table(spark, path)
    stale_writer = Table(spark, path)
    first_writer.replace(spark.range(1))
    files_before = read_files(path)
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(spark.range(2))
    assert read_files(path) == files_before


def test_update_replaces_drops_and_appends_by_partition(spark, path, days):
    table = publish_table(days(("01", 1), ("02", 2), ("03", 3), ("04", 4)), path, "day")
    untouched_files = table.read(["04"]).inputFiles()
    table.update(days(("01", 10), ("03", 30)), replacing=["01", "02"])
    reopened_table = Table(spark, path)
    assert_same_rows(
        reopened_table.read(), [("01", 10), ("03", 3), ("03", 30), ("04", 4)]
    )
    assert_same_rows(reopened_table.read(["03", "09"]), [("03", 3), ("03", 30)])
    assert reopened_table.read(["04"]).inputFiles() == untouched_files


def test_upsert_replaces_rows_by_key(spark, path, days):
    table = Table(spark, path, "day")
    table.upsert(days(("01", 1), ("01", 2)).withColumn("v", lit("old")), ["n"])
    table.upsert(days(("01", 2), ("02", 3)).withColumn("v", lit("new")), ["n"])
    assert_same_rows(
        table.read(), [("01", 1, "old"), ("01", 2, "new"), ("02", 3, "new")]
    )


def test_upserts_are_compacted_periodically_without_restoring_deleted_rows(
    spark, path, days, monkeypatch
):
    monkeypatch.setattr(tables, "_CROWDED", 3)
    monkeypatch.setattr(tables, "_FULL_MERGE_EVERY", 6)
    table = Table(spark, path, "day")
    expected_rows = [("01", n) for n in range(6)]
    table.upsert(days(*expected_rows), ["n"])
    first_write = table.writes["01"][0]
    for n in range(5):
        assert table.writes["01"][0] == first_write and len(table.writes["01"]) <= 3
        expected_rows[n] = ("02", n)
        table.upsert(days(*expected_rows), ["n"], instead_of=table.read())
        assert_same_rows(Table(spark, path).read(), expected_rows)
    assert (
        sum(spark.read.parquet(folder).count() for folder in table.newest_folders) == 6
    )


def test_integer_widening_never_loses_precision(spark, path):
    table = publish_table(
        spark.sql(f"SELECT '01' day, {2**53 + 1} firm_id, firm_id n"), path, "day"
    )
    table.update(spark.sql("SELECT '02' day, 7D firm_id, 0.5D n"))
    assert_same_rows(table.read().select("firm_id"), [(2**53 + 1,), (7,)])
    with pytest.raises(SparkRuntimeException, match="does not fit a double"):
        table.read().collect()


def test_repeated_appends_are_compacted(spark, path, days):
    table = Table(spark, path, "day")
    for n in range(18):
        table.update(days(("01", n)))
    assert_same_rows(table.read(), [("01", n) for n in range(18)])
    assert len(table.read().inputFiles()) == 2


def test_appends_can_add_fields_and_widen_types(spark, path):
    old_schema_sql = (
        "SELECT '01' day, 1L fee, named_struct('a', 1, 'b', 'x') nested, array(1) mixed"
    )
    new_schema_sql = "SELECT 'text' mixed, named_struct('c', true, 'a', 2) nested, 2.5D fee, '02' day, 7 added"
    table = publish_table(spark.sql(old_schema_sql), path, "day")
    table.update(spark.sql(new_schema_sql))
    assert_same_rows(
        table.read(),
        [
            ("01", 1.0, {"a": 1, "b": "x", "c": None}, "[1]", None),
            ("02", 2.5, {"a": 2, "b": None, "c": True}, "text", 7),
        ],
    )


def test_notes_are_committed_with_data(spark, path, days):
    table = Table(spark, path, "day")
    table.notes["upto"] = 5
    assert Table(spark, path).notes == {}
    table.update(days(("01", 1)))
    assert Table(spark, path).notes == {"upto": 5}


def test_versions_without_live_partitions_are_reported_unused(spark, path, days):
    table = publish_table(days(("01", 1), ("02", 2)), path, "day")
    table.update(days(("01", 3)), replacing=["01"])
    table.update(days(("01", 4)), replacing=["01"])
    versions = VersionedFolder(spark, path).versions()
    assert list(versions.values()) == [True, False, True]
    assert all(Path(folder).exists() for folder in versions)


def test_invalid_usage_raises(spark, path, days):
    with pytest.raises(ValueError, match="must be named"):
        Table(spark, "")
    with pytest.raises(FileNotFoundError):
        Table(spark, path).read()
    table = publish_table(days(("01", 1)), path)
    with pytest.raises(ValueError, match="replaced whole"):
        table.update(days(("01", 1)))
    with pytest.raises(ValueError, match="not partitioned by"):
        Table(spark, path, "day")


def test_storage_deletes_only_paths_it_reserved(spark, tmp_path):
    (tmp_path / "theirs").write_text("keep")
    with pytest.raises(PermissionError):
        Storage(spark, str(tmp_path)).discard("theirs")
    assert (tmp_path / "theirs").exists()
