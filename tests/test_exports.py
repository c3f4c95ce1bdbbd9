"""Tests for CSV and sheet exports. The edge-case strings are synthetic."""

import csv
import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyhouse.queries.reports import daily_counters_sheet
from tallyhouse.sinks.sheet import (
    SheetReceipt,
    build_sheet_grid,
    build_upload_ranges,
    write_sheet,
)
from tallyhouse.sources.tables import DataFolder
from tests.checks import collect_tuples
from tests.rows import utc_ts

TODAY = date(2024, 10, 31)


@pytest.fixture
def snapshots(spark, data_folders):
    return DataFolder(spark, data_folders["awkward"]).snapshots()


def list_csv_files(folder: str | Path) -> list[Path]:
    return sorted(Path(folder).glob("*.csv"))


def read_report_keys(folder: str | Path) -> list[tuple]:
    """Return (date, client) keys in file order, using the csv module as an independent reader."""
    keys = []
    for path in list_csv_files(folder):
        with path.open(encoding="utf-8", newline="") as file:
            keys += [
                (row["date"], row["client"].encode()) for row in csv.DictReader(file)
            ]
    return keys


def test_sheet_cells_are_literal_text_and_refresh_removes_stale_rows(spark, tmp_path):
    target = str(tmp_path)
    assert write_sheet(spark.range(50), target) == SheetReceipt(
        target, rows=50, columns=1
    )
    rows = [("=1+1", utc_ts("03-09 06:00"), 0), (None, None, None)]
    df = spark.createDataFrame(rows, "a string, t timestamp, n long")
    assert write_sheet(df, target) == SheetReceipt(target, rows=2, columns=3)
    assert collect_tuples(pq.read_table(target).sort_by("row_no")) == [
        (1, "a", "t", "n"),
        (2, "=1+1", "2024-03-09 06:00:00.000000+00:00", "0"),
        (3, "", "", ""),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_upload_ranges_reconstruct_grid(spark, data_folders):
    grid_df = daily_counters_sheet(spark, data_folders["awkward"])
    rebuilt = []
    for _, cell_range, cells_json in sorted(
        collect_tuples(build_upload_ranges(grid_df, rows_per_range=100))
    ):
        rows = json.loads(cells_json)
        assert (
            cell_range == f"A{len(rebuilt) + 1}:P{len(rebuilt) + len(rows)}"
            and len(rows) <= 100
        )
        rebuilt += rows
    assert [(row_no, *row) for row_no, row in enumerate(rebuilt, 1)] == sorted(
        collect_tuples(grid_df)
    )


def test_upload_range_extends_beyond_column_z(spark):
    wide_df = spark.range(1).selectExpr(*(f"id AS c{i}" for i in range(53)))
    assert build_upload_ranges(build_sheet_grid(wide_df)).first()["range"] == "A1:BA2"
