"""Tests that table updates are idempotent, order-independent and limited to affected partitions."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, day

from tallyhouse import schemas
from tallyhouse.plans import arrivals, upkeep
from tallyhouse.plans.report import ReportOptions, closing_report, daily_report
from tallyhouse.queries import load_sql_statements
from tallyhouse.queries.common import SNAPSHOT_SUMMARY, flatten_snapshots
from tallyhouse.sources.tables import DataFolder
from tests.checks import assert_same_rows, run_sql, collect_tuples
from tests.rows import A, utc_ts, make_dataframe, make_snapshot

OPTIONS = ReportOptions(date(2024, 3, 10), sources=[A])
HISTORY = [
    make_snapshot("Alba", "03-08 06:00", [(A, 1)], firm_id=1),
    make_snapshot("Alba", "03-09 06:00", [(A, 2)], firm_id=1),
    make_snapshot("Brisa", "03-09 06:00", [(A, 3)], firm_id=1),
]
CORRECTION = make_snapshot(
    "Alba", "03-09 06:00:00.9", [(A, 9)], firm_id=1, arrived_at=utc_ts("03-10 08:00")
)


@pytest.fixture
def tables(spark, data_folders) -> DataFolder:
    return DataFolder(spark, data_folders["awkward"])


def read_report_cells(table) -> list[tuple]:
    return sorted(collect_tuples(table.read().select("client", day("date"), A)))


def test_upsert_is_idempotent_and_order_independent(tables, data_folders, tmp_path):
    table = arrivals.publish_snapshots_by_day(tables.snapshots(), str(tmp_path))
    is_late = col("arrived_at") > utc_ts("10-31 15:00")
    for batch_filter in (is_late, ~is_late, is_late):
        arrivals.upsert_batches(tables.arrivals().filter(batch_filter), table)
    expected = run_sql(
        data_folders["awkward"], load_sql_statements()["upsert_snapshot_batches"]
    )
    assert_same_rows(
        flatten_snapshots(table.read(), *SNAPSHOT_SUMMARY, "arrived_at"), expected
    )


def test_repeated_append_does_not_duplicate_arrivals(tables, tmp_path):
    table = arrivals.publish_snapshots_by_day(tables.snapshots(), str(tmp_path))
    early_df = tables.arrivals().filter(col("arrived_at") < utc_ts("10-31 00:00"))
    for batch_df in (early_df, tables.arrivals(), tables.arrivals()):
        counts = arrivals.append_arrivals(batch_df, table)
    assert counts.filter("rewritten OR rows_before != rows_after").isEmpty()
    expected_df = tables.arrivals().unionByName(
        tables.snapshots(), allowMissingColumns=True
    )
    assert_same_rows(table.read().select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("add", [arrivals.upsert_batches, arrivals.append_arrivals])
def test_partitions_without_arrivals_are_not_rewritten(spark, tmp_path, add):
    table = arrivals.publish_snapshots_by_day(
        make_dataframe(spark, HISTORY), str(tmp_path)
    )
    files_before = table.read(["20240308"]).inputFiles()
    add(make_dataframe(spark, [CORRECTION], schemas.ARRIVAL), table)
    assert table.read(["20240308"]).inputFiles() == files_before
    assert len(table.read(["20240309"]).inputFiles()) == 1


def test_correction_updates_and_deletes_carried_forward_rows(spark, tmp_path):
    history_df = make_dataframe(spark, HISTORY)
    correction_df = make_dataframe(spark, [CORRECTION], schemas.ARRIVAL)
    table = arrivals.publish_report_by_date(history_df, str(tmp_path), OPTIONS)
    files_before = table.read(["2024-03-08"]).inputFiles()
    assert ("Brisa", 10, 3) in read_report_cells(table)
    for _ in range(2):
        arrivals.refresh_report(history_df, correction_df, table, OPTIONS)
        assert read_report_cells(table) == [
            ("Alba", 8, 1),
            ("Alba", 9, 9),
            ("Alba", 10, 9),
        ]
    assert table.read(["2024-03-08"]).inputFiles() == files_before


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    late_arrival = make_snapshot(
        "Cedro", "03-09 07:00", [(A, 4)], firm_id=2, arrived_at=utc_ts("03-10 09:00")
    )
    stale_arrival = {
        **CORRECTION,
        "counters": None,
        "arrived_at": utc_ts("03-10 07:00"),
    }
    history_df = make_dataframe(spark, HISTORY)
    table = arrivals.publish_report_by_date(history_df, str(tmp_path), OPTIONS)
    for arrival in CORRECTION, late_arrival, stale_arrival:
        arrivals.refresh_report(
            history_df,
            make_dataframe(spark, [arrival], schemas.ARRIVAL),
            table,
            OPTIONS,
        )
    rebuilt_df = daily_report(
        make_dataframe(spark, [HISTORY[0], CORRECTION, late_arrival]), OPTIONS
    )
    assert_same_rows(table.read(), rebuilt_df)


def test_carried_forward_rows_are_removed_on_date_rollover(spark, tmp_path):
    history_df = make_dataframe(spark, HISTORY)
    empty_df = make_dataframe(spark, [], schemas.ARRIVAL)
    table = arrivals.publish_report_by_date(history_df, str(tmp_path), OPTIONS)
    arrivals.refresh_report(
        history_df, empty_df, table, ReportOptions(date(2024, 3, 11), sources=[A])
    )
    assert read_report_cells(table) == [("Alba", 8, 1), ("Alba", 9, 2), ("Brisa", 9, 3)]


def test_refresh_rejects_mismatched_report_layout(spark, tmp_path):
    history_df = make_dataframe(spark, HISTORY)
    correction_df = make_dataframe(spark, [CORRECTION], schemas.ARRIVAL)
    table = arrivals.publish_report_by_date(history_df, str(tmp_path), OPTIONS)
    with pytest.raises(ValueError, match="was made with layout"):
        arrivals.refresh_report(
            history_df, correction_df, table, replace(OPTIONS, zone="Europe/Madrid")
        )


@pytest.mark.parametrize(
    "shrink",
    [
        upkeep.distinct_snapshots,
        lambda df: upkeep.downsample_snapshots(df, date(2024, 11, 1)),
    ],
    ids=["dedupe", "thin"],
)
def test_maintenance_is_idempotent_and_preserves_row_values_and_reports(tables, shrink):
    snapshots = tables.snapshots()
    options = ReportOptions(date(2024, 10, 31))
    reduced_df = shrink(snapshots)
    assert reduced_df.count() < snapshots.count()
    assert reduced_df.select(*snapshots.columns).exceptAll(snapshots).isEmpty()
    assert_same_rows(shrink(reduced_df), reduced_df)
    for build_report in (daily_report, closing_report):
        assert_same_rows(
            build_report(reduced_df, options), build_report(snapshots, options)
        )
