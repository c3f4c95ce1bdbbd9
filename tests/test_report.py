"""Tests for the report's business rules, using datasets small enough to verify by hand."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tallyhouse.functions.text import format_json
from tallyhouse.operators.snapshots import (
    carry_forward_snapshots,
    first_snapshots,
    last_snapshots,
    select_report_snapshots,
    filter_valid_snapshots,
)
from tallyhouse.plans import report
from tallyhouse.plans.report import REPORT_ORDER, ReportOptions, daily_report
from tallyhouse.queries import reports
from tallyhouse.schemas import REPORT_SOURCES
from tallyhouse.sources.catalog import MAX_LISTED_SOURCES
from tests.checks import assert_same_rows, select, collect_tuples
from tests.rows import A, SOURCE_B, utc_ts, entries, make_dataframe, make_snapshot

TODAY = date(2024, 3, 10)
OPTIONS = ReportOptions(TODAY, sources=[A, SOURCE_B])

HISTORY = [
    make_snapshot("Alba", "03-08 06:00", [(A, 1)]),
    make_snapshot("Alba", "03-09 06:00", [(A, 5), (SOURCE_B, 2)]),
    make_snapshot("Alba", "03-09 18:00", [(A, 9), (SOURCE_B, 4)]),
    make_snapshot("Alba", "03-10 06:00", [(A, 7)]),
    make_snapshot("Alba", "03-10 12:00", [(A, 8), (SOURCE_B, 8)]),
    make_snapshot("Brisa", "03-09 06:00", [(A, 3), (SOURCE_B, 1)]),
    make_snapshot("Brisa", "03-09 20:00", [(A, 6)]),
    make_snapshot("Cedro", "03-08 06:00", [(SOURCE_B, 4)]),
    make_snapshot("Duna", "03-09 06:00", []),
    make_snapshot("Duna", "03-10 06:00", None),
    make_snapshot(
        "Ebro",
        "03-10 06:00",
        [(A, 2), (A, 11), (A, None), ("x", 9), None, (None, 5), (SOURCE_B, 0)],
    ),
    make_snapshot(None, "03-10 06:00", [(A, 1)]),
    make_snapshot(None, "03-10 06:00", [(A, 1)], clientAccount=None),
    make_snapshot("Faro", None, [(A, 1)]),
    make_snapshot("", "03-10 06:00", [(A, -1)]),
    make_snapshot("Gala", "03-09 23:30", [(A, 4)]),
    make_snapshot("Hiedra", "03-09 06:00", [(A, 1)]),
    make_snapshot("Hiedra", "03-11 06:00", [(A, 2)]),
    make_snapshot("alba", "03-10 06:00", [("x", 1)]),
]


def make_report_row(client, timestamp, day, *counts):
    return client, utc_ts(timestamp), date(2024, 3, day), *counts


EXPECTED_REPORT = [
    make_report_row("Alba", "03-08 06:00", 8, 1, None),
    make_report_row("Cedro", "03-08 06:00", 8, None, 4),
    make_report_row("Alba", "03-09 06:00", 9, 5, 2),
    make_report_row("Brisa", "03-09 06:00", 9, 3, 1),
    make_report_row("Duna", "03-09 06:00", 9, None, None),
    make_report_row("Gala", "03-09 23:30", 9, 4, None),
    make_report_row("Hiedra", "03-09 06:00", 9, 1, None),
    make_report_row("", "03-10 06:00", 10, -1, None),
    make_report_row("Alba", "03-10 06:00", 10, 7, None),
    make_report_row("Brisa", "03-09 20:00", 10, 6, None),
    make_report_row("Duna", "03-10 06:00", 10, None, None),
    make_report_row("Ebro", "03-10 06:00", 10, 11, 0),
    make_report_row("Gala", "03-09 23:30", 10, 4, None),
    make_report_row("Hiedra", "03-09 06:00", 10, 1, None),
    make_report_row("alba", "03-10 06:00", 10, None, None),
    make_report_row("Hiedra", "03-11 06:00", 11, 2, None),
]


@pytest.fixture(scope="module")
def history(spark):
    return make_dataframe(spark, HISTORY)


def test_returns_first_and_carried_forward_snapshots_in_report_order(history):
    assert (
        collect_tuples(daily_report(history, OPTIONS).orderBy(*REPORT_ORDER))
        == EXPECTED_REPORT
    )


def test_default_columns(history):
    columns = daily_report(history, ReportOptions()).columns
    assert columns == ["client", "ingested_at", "date", *REPORT_SOURCES]


def test_null_to_zero_fills_all_null_counts(history):
    filled_df = daily_report(
        history, ReportOptions(TODAY, sources=[A, SOURCE_B], null_to_zero=True)
    )
    assert_same_rows(
        filled_df, [(*row[:3], row[3] or 0, row[4] or 0) for row in EXPECTED_REPORT]
    )


def test_report_is_invariant_to_duplicates_order_and_partitioning(spark):
    shuffled_df = make_dataframe(spark, HISTORY[::-1] + HISTORY[::2]).repartition(5)
    assert_same_rows(daily_report(shuffled_df, OPTIONS), EXPECTED_REPORT)


def test_single_pass_matches_union_of_first_and_carried_forward_snapshots(history):
    valid_df = filter_valid_snapshots(history)
    union_df = first_snapshots(valid_df).unionByName(
        carry_forward_snapshots(valid_df, TODAY)
    )
    assert_same_rows(select_report_snapshots(valid_df, TODAY), union_df)


def test_time_zone_shifts_date_but_not_timestamp(history):
    madrid_options = ReportOptions(TODAY, "Europe/Madrid", [A])
    gala_df = daily_report(history, madrid_options).filter("client = 'Gala'")
    assert collect_tuples(gala_df) == [make_report_row("Gala", "03-09 23:30", 10, 4)]
    assert {
        row[0]
        for row in collect_tuples(report.build_carried_rows(history, madrid_options))
    } == {"Brisa", "Hiedra"}


def test_today_defaults_to_current_date_in_time_zone():
    before = (datetime.now(UTC) + timedelta(hours=14)).date()
    today = ReportOptions(zone="Pacific/Kiritimati").today
    assert before <= today <= (datetime.now(UTC) + timedelta(hours=14)).date()


def test_closing_report_assigns_last_snapshot_to_next_day(history):
    alba_df = report.closing_report(history, OPTIONS).filter("client = 'Alba'")
    assert_same_rows(
        alba_df,
        [
            make_report_row("Alba", "03-08 06:00", 9, 1, None),
            make_report_row("Alba", "03-09 18:00", 10, 9, 4),
            make_report_row("Alba", "03-10 12:00", 11, 8, 8),
        ],
    )


def test_ties_are_broken_by_counters_with_nulls_and_prefixes_first(spark):
    sorted_counters = [
        None,
        [],
        [None],
        [(None, 1)],
        [(A, None)],
        [(A, 1)],
        [(A, 1), (A, 0)],
        [(SOURCE_B, 0)],
    ]
    tied_snapshots = [
        make_snapshot(f"Twin {i}", "03-09 06:00", counters)
        for i in range(len(sorted_counters) - 1)
        for counters in (sorted_counters[i + 1], sorted_counters[i])
    ]
    valid_df = filter_valid_snapshots(make_dataframe(spark, tied_snapshots))
    for select_snapshots, expected in (
        (first_snapshots, sorted_counters[:-1]),
        (last_snapshots, sorted_counters[1:]),
    ):
        actual = collect_tuples(
            select_snapshots(valid_df).orderBy("client").select("counters")
        )
        assert actual == [(entries(counters),) for counters in expected]


def test_counter_fields_are_matched_by_name(spark):
    reordered_df = spark.sql(
        f"""SELECT named_struct('tradeName', 'Alba') AS clientAccount, now() AS ingestion_ts,
            array(named_struct('count', 3.0D, 'unit', 'x', 'source', '{A}'), NULL) AS counters"""
    )
    json_df = filter_valid_snapshots(reordered_df).select(format_json("counters"))
    assert collect_tuples(json_df) == [(f'[{{"source":"{A}","count":3}},null]',)]


def test_supports_arbitrary_source_names(spark):
    sources = ["a'b", "a\\b", "${a}", "a.b", "`", "", "A", "a", "date"]
    snapshots_df = make_dataframe(
        spark, [make_snapshot("Alba", "03-10 06:00", list(zip(sources, range(9))))]
    )
    report_df = daily_report(snapshots_df, ReportOptions(TODAY, sources=sources))
    assert collect_tuples(report_df) == [
        make_report_row("Alba", "03-10 06:00", 10, *range(9))
    ]
    assert len({name.lower() for name in report_df.columns}) == 12


@pytest.mark.parametrize("folder", ["sf0.01", "awkward"])
def test_all_sources_report_includes_unlisted_counters(spark, data_folders, folder):
    data_dir = data_folders[folder]
    wide_report = reports.daily_counters_all_sources(spark, data_dir).toArrow()
    assert_same_rows(
        wide_report.select(range(16)), reports.daily_counters(spark, data_dir)
    )

    sources = select(
        data_dir, "SELECT DISTINCT unnest(counters).source FROM status_snapshots"
    )
    source_by_column = {
        report.source_column_name(source): source
        for (source,) in sources
        if source is not None
    }
    assert sorted(wide_report.column_names[3:]) == sorted(source_by_column)
    observed_rows = [
        row
        for row in wide_report.to_pylist()
        if row["date"] == row["ingested_at"].date()
    ]
    unpivoted_rows = [
        (row["client"], row["date"], source, row[column])
        for row in observed_rows
        for column, source in source_by_column.items()
        if row[column] is not None
    ]
    expected_sql = """
        SELECT client, date, entry.source, max(entry.count)
        FROM (SELECT *, unnest(counters) AS entry FROM valid WHERE opens)
        WHERE entry.source IS NOT NULL AND entry.count IS NOT NULL GROUP BY ALL"""
    assert_same_rows(unpivoted_rows, select(data_dir, expected_sql))


def test_all_sources_report_adds_column_per_source_or_raises_over_limit(spark):
    def build_report(num_sources: int):
        pairs = [(f"new_{i:04}", i) for i in range(num_sources)]
        return report.build_all_sources_report(
            make_dataframe(spark, [make_snapshot("Alba", "03-10 06:00", pairs)]),
            OPTIONS,
        )

    assert collect_tuples(build_report(205))[0][5:] == tuple(range(205))
    with pytest.raises(ValueError, match="unlisted sources"):
        build_report(MAX_LISTED_SOURCES + 1)
