"""End-to-end CLI tests. All landed response bodies, valid and malformed, are synthetic."""

import json
import os
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.queries import get_named_queries, load_sql_statements
from tallyhouse.session import get_shared_folder
from tallyhouse.sinks.table import Table
from tallyhouse.storage import Storage
from tests.checks import run_sql
from tests.rows import (
    A,
    utc_ts,
    to_parquet_bytes,
    make_record,
    make_snapshot,
    write_files,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> list[dict]:
        main(command.split())
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def data(data_folders) -> str:
    return data_folders["sf0.001"]


def test_command_cleans_up_shared_folder(spark, run, data, tmp_path):
    def list_work_folders() -> list[str]:
        names = Storage(spark, get_shared_folder(spark)).children()
        return [name for name in names if name.startswith("tallyhouse")]

    before = list_work_folders()
    (receipt,) = run(f"query daily_counters_sheet --data {data} --target {tmp_path}")
    assert list_work_folders() == before
    assert spark.read.parquet(str(tmp_path)).count() == receipt["rows"] > 1


@pytest.mark.parametrize(
    ("command", "query"),
    [
        ("add-arrivals --arrivals {arrivals}", "upsert_snapshot_batches"),
        (
            "update-report --arrivals {arrivals} --today 2024-10-31",
            "merge_arrivals_into_report",
        ),
        ("quarantine", "quarantine_invalid_snapshots"),
        ("dedupe", "dedupe_stored_snapshots"),
        ("thin --today 2024-10-31", "thin_old_snapshots"),
    ],
)
def test_table_maintenance_row_counts_match_reference_sql(
    run, data, tmp_path, command, query
):
    command = command.format(arrivals=f"{data}/incoming_snapshots.parquet")
    (receipt,) = run(
        f"{command} --local {data}/status_snapshots.parquet --target {tmp_path}"
    )
    assert receipt["rows"] == run_sql(data, load_sql_statements()[query]).num_rows


def test_loose_files_can_be_audited_and_reported_without_compaction(run, tmp_path):
    files = {
        "status/20240309/1709964000_0.parquet": [
            make_snapshot("Alba", "03-09 06:00", [(A, 5)])
        ],
        "status/copy.parquet": [make_snapshot("Brisa", "03-08 06:00", [])],
    }
    bucket = write_files(
        tmp_path / "b", {key: to_parquet_bytes(rows) for key, rows in files.items()}
    )
    (audit,) = run(f"audit-bucket --bucket {bucket} --target {tmp_path}/verdicts")
    assert (audit["ok"], audit["misfiled"]) == (1, 1)

    source_args = f"--bucket {bucket} --key status --loose-files"
    (export,) = run(
        f"report {source_args} --sources {A} --out {tmp_path}/out --single-file"
    )
    assert Path(export["path"]).read_text().splitlines() == [
        f"client,ingested_at,date,{A}",
        "Brisa,2024-03-08 06:00:00.000000+00:00,2024-03-08,",
        "Alba,2024-03-09 06:00:00.000000+00:00,2024-03-09,5",
    ]


def test_streams_and_named_queries(spark, run, data, tmp_path):
    run(
        f"stream health --data {data} --target {tmp_path}/health --bytes-per-batch 1000"
    )
    assert Table(spark, f"{tmp_path}/health").read().count() > 0

    command = (
        f"query carried_forward_today --data {data} --target {tmp_path}/carried --today"
    )
    assert run(f"{command} 2024-10-31")[0]["rows"] > 0
    assert run(f"{command} 2020-01-01")[0]["rows"] == 0
    assert len(list((tmp_path / "carried.history").iterdir())) == 1
    assert [
        version["in_use"] for version in run(f"versions --target {tmp_path}/health")
    ] == [True]


def test_bucket_repair_publish_and_erase_workflow(run, tmp_path):
    body = json.dumps(
        {"partnerships": [make_record("Alba", [(A, 5)], partnership_id=1)]}
    ).encode()
    landing_dir = write_files(tmp_path / "landed", {"1.json": body})
    bucket_arg = f"--bucket {tmp_path}/b"
    os.utime(f"{landing_dir}/1.json", (0, utc_ts("03-09 06:00").timestamp()))
    assert (
        run(
            f"repair --landed {landing_dir} --firm 7 {bucket_arg} --target {tmp_path}/r"
        )[0]["created"]
        == 1
    )
    (receipt,) = run(f"named-files {bucket_arg}")
    erase_command = f"erase {bucket_arg} --table {receipt['compacted']} --before 2024-04-01 --target {tmp_path}/e"
    assert run(erase_command)[0]["rows_erased"] == 2


def test_help_and_readme_list_every_query_with_its_description(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for text in (capsys.readouterr().out, readme):
        assert all(
            name in text and query.__doc__ in text
            for name, query in get_named_queries().items()
        )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["ingest", "--bucket", "b"], "--responses --landed is required"),
        (["ingest", "--responses", "r"], "required: --bucket"),
        (["ingest", "--landed", "l", "--bucket", "b"], "needs --firm"),
        (["sheet", "--local", ".", "--target", ""], "must not be empty"),
        (["report", "--out", "o"], "bucket and a key"),
        (["report", "--out", "o", "--zone", "Mars/Olympus"], "unknown time zone"),
        (["query", "daily_counters", "--target", "t"], "Name --data"),
        (["raw", "--out", "o", "--local", "/no/such/file"], "does not exist"),
    ],
)
def test_invalid_arguments_fail_before_spark_starts(
    monkeypatch, capsys, arguments, message
):
    monkeypatch.setattr("tallyhouse.cli.start_session", None)
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code != 0
    assert message in capsys.readouterr().err
