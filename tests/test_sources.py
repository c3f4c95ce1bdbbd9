"""Tests for resolving and reading inputs, session configuration and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.session import configure_session, get_shared_folder, new_work_folder
from tallyhouse.sources.catalog import MAX_LISTED_SOURCES, CounterCatalog
from tallyhouse.sources.locations import resolve_input_uri, build_object_store_conf
from tallyhouse.sources.tables import read_table
from tests.checks import collect_tuples
from tests.rows import utc_ts


def test_local_override_takes_precedence_and_must_exist(tmp_path, monkeypatch):
    monkeypatch.setenv("HOME", str(tmp_path))
    (tmp_path / "history.parquet").touch()
    assert (
        resolve_input_uri("~/history.parquet", "lake", "key")
        == f"file://{tmp_path}/history.parquet"
    )
    with pytest.raises(FileNotFoundError):
        resolve_input_uri("~/misspelt.parquet", "lake", "key")


def test_input_uri_defaults_to_bucket_and_key():
    assert (
        resolve_input_uri("", "lake", "/status_grouped") == "s3a://lake/status_grouped"
    )
    assert (
        resolve_input_uri(None, "hdfs://cluster/lake/", "a") == "hdfs://cluster/lake/a"
    )
    with pytest.raises(ValueError, match="bucket and a key"):
        resolve_input_uri(None, "lake", "")


def test_object_store_settings():
    assert build_object_store_conf(None) == {}
    assert build_object_store_conf("https://store.example") == {
        "spark.hadoop.fs.s3a.endpoint": "https://store.example",
        "spark.hadoop.fs.s3a.endpoint.region": "us-east-1",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


@pytest.mark.parametrize(
    "stored", [pa.timestamp("ns", "Europe/Madrid"), pa.timestamp("us")]
)
def test_timestamps_are_read_as_utc_instants(spark, tmp_path, stored):
    timestamp = utc_ts("03-09 06:00:00.123456")
    pq.write_table(
        pa.table({"ingestion_ts": pa.array([timestamp]).cast(stored)}), tmp_path / "t"
    )
    assert collect_tuples(read_table(spark, str(tmp_path / "t"))) == [(timestamp,)]


def test_catalog_load_rejects_too_many_sources(spark):
    oversized_df = spark.range(MAX_LISTED_SOURCES + 1).selectExpr(
        "string(id) source", "'a' area", "'b' kind"
    )
    with pytest.raises(ValueError, match="cannot list more"):
        CounterCatalog.load(oversized_df)


def test_explicit_session_settings_override_defaults(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    custom_session = spark.newSession()
    custom_session.conf.set(key, "9000")
    assert configure_session(custom_session).conf.get(key) == "9000"
    assert configure_session(spark.newSession()).conf.get(key) == "4000"


def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    """Return a minimal SparkSession stub."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_work_folders_are_unique_paths_under_shared_folder():
    session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    assert new_work_folder(session).startswith("hdfs://cluster/shared/tallyhouse-")
    assert new_work_folder(session) != new_work_folder(session)


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_folder(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))
