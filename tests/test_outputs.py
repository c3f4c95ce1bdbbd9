"""Tests for outputs published to fixed paths, as seen by external readers."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from tallyhouse.sinks.outputs import publish_table
from tallyhouse.storage import Storage
from tallyhouse.task_files import TaskFiles, resolve_task_uri
from tests.checks import assert_same_rows
from tests.rows import read_files


def test_publish_overwrites_target_and_archives_previous_output(spark, tmp_path):
    target = str(tmp_path / "a table")
    first_df = publish_table(spark.range(5), target)
    publish_table(first_df.filter("id < 2"), target)
    for actual in pq.read_table(target), spark.read.parquet(target):
        assert_same_rows(actual, [(0,), (1,)])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "a table",
        "a table.history",
    ]
    assert pq.read_table(f"{target}.history").num_rows == 5


def test_failed_write_leaves_output_unchanged(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path / "table"))
    before = read_files(tmp_path)
    failing_df = spark.range(9, numPartitions=1).filter(
        assert_true(col("id") < 8).isNull()
    )
    with pytest.raises(SparkRuntimeException):
        publish_table(failing_df, str(tmp_path / "table"))
    assert read_files(tmp_path) == before


def test_interruption_between_renames_restores_previous_output(
    spark, tmp_path, monkeypatch
):
    publish_table(spark.range(3), str(tmp_path / "table"))
    before = read_files(tmp_path)
    original_move = Storage.move

    def fail_on_staging_move(storage, name, new_name):
        if "draft" in name:
            raise InterruptedError
        original_move(storage, name, new_name)

    monkeypatch.setattr(Storage, "move", fail_on_staging_move)
    with pytest.raises(InterruptedError):
        publish_table(spark.range(9), str(tmp_path / "table"))
    assert read_files(tmp_path) == before


def test_failed_task_leaves_no_partial_file_and_retry_overwrites(spark, tmp_path):
    task_files = TaskFiles(resolve_task_uri(spark, str(tmp_path / "a b%41")))
    with pytest.raises(InterruptedError), task_files.writing("shard") as file:
        file.write(b"half")
        raise InterruptedError
    assert read_files(tmp_path) == {}
    for content in b"first", b"retry":
        with task_files.writing("shard") as file:
            file.write(content)
    assert read_files(tmp_path) == {"a b%41/shard": b"retry"}
