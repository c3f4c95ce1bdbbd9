"""Tests for analytics edge cases that are rare or absent in the sample datasets."""

from datetime import date

import pytest

from tallyhouse.analytics import backlog, counters, distributions
from tallyhouse.analytics.firms import compute_unreported_backlog
from tallyhouse.audits import identity
from tallyhouse.queries import stages
from tests.checks import assert_same_rows, collect_tuples
from tests.rows import A, SOURCE_B, utc_ts, make_dataframe, make_snapshot, write_tables


def make_daily_snapshots(spark, **counts_by_source: list[int]):
    """Build snapshots for a single client on consecutive days in March."""
    daily_counts = enumerate(zip(*counts_by_source.values()), start=1)
    rows = [
        make_snapshot("Alba", f"03-{day:02} 06:00", list(zip(counts_by_source, counts)))
        for day, counts in daily_counts
    ]
    return make_dataframe(spark, rows)


def test_outlier_at_midpoint_produces_zero_slope(spark):
    snapshots = make_daily_snapshots(
        spark, flat=[3, 3, 3, 2**60, 3, 3, 3], rising=[0, 2, 4, 6, 8, 10, 12]
    )
    slopes = backlog.compute_trends(snapshots, ["flat", "rising"]).select(
        "source", "slope"
    )
    assert sorted(collect_tuples(slopes)) == [("flat", 0.0), ("rising", 2.0)]


@pytest.mark.usefixtures("many_partitions")
def test_correlation_of_constant_and_near_constant_counters(spark):
    large_counts = [10**9 + step for step in range(20)]
    snapshots = make_daily_snapshots(
        spark, a=large_counts, b=large_counts[::-1], c=[7] * 20
    )
    assert sorted(
        collect_tuples(distributions.compute_correlations(snapshots, ["c", "b", "a"]))
    ) == [
        ("a", "b", 20, pytest.approx(-1)),
        ("a", "c", 20, None),
        ("b", "c", 20, None),
    ]


def test_spike_threshold_uses_interpolated_median(spark):
    baseline = [5, 6] * 7
    snapshots = make_daily_snapshots(
        spark,
        over=[*baseline, 23],
        level=[*baseline, 22],
        new=[None, *baseline[1:], 99],
    )
    spikes = backlog.detect_spikes(snapshots, ["over", "level", "new"])
    assert collect_tuples(spikes) == [("Alba", date(2024, 3, 15), "over", 23, 14, 5.5)]


def test_queue_set_at_exactly_min_support_is_frequent(spark):
    snapshots = make_daily_snapshots(spark, a=[20] * 2 + [0] * 18, b=[20] + [19] * 19)
    expected = [("a", 1, 2, 0.1), ("b", 1, 1, 0.05), ("a,b", 2, 1, 0.05)]
    assert_same_rows(
        backlog.find_frequent_long_queue_sets(snapshots, ["b", "a"]), expected
    )


def test_tied_highs_use_earliest_timestamp_at_int64_limits(spark):
    counts = {
        "06:00": 2**63 - 2,
        "07:00": 2**63 - 1,
        "08:00": 2**63 - 1,
        "09:00": -(2**63),
    }
    rows = [
        make_snapshot("Alba", f"03-01 {time}", [(A, count)])
        for time, count in counts.items()
    ]
    ranges = counters.compute_intraday_ranges(
        make_dataframe(spark, rows), [A, SOURCE_B]
    )
    assert collect_tuples(ranges.select("low", "high_at")) == [
        (-(2**63), utc_ts("03-01 07:00"))
    ]


def test_reading_duration_is_capped_at_one_day_and_split_at_midnight(spark):
    counts = {"03-01 18:00": 8, "03-02 06:00": -1, "03-05 00:00": 3}
    snapshots = make_dataframe(
        spark,
        [
            make_snapshot("Alba", timestamp, [(A, count)])
            for timestamp, count in counts.items()
        ],
    )
    means = counters.compute_time_weighted_means(snapshots, [A])
    means_with_hours = means.selectExpr(
        "day(date)", "covered_micros div 3600000000", "mean_value"
    )
    assert_same_rows(
        means_with_hours, [(1, 6, 8.0), (2, 24, 2.0), (3, 6, 0.0), (5, 24, 3.0)]
    )


def test_shared_name_links_at_most_ten_partnerships(spark):
    names = ["Ten"] * 10 + ["Eleven"] * 11
    rows = [make_snapshot(name, None, partnership_id=i) for i, name in enumerate(names)]
    expected = [(i, 0, 10) if i < 10 else (i, i, 1) for i in range(21)]
    assert_same_rows(
        identity.resolve_identity_groups(make_dataframe(spark, rows)), expected
    )


def test_reported_backlog_matches_report_with_null_partnership_id(spark):
    def make_hourly_snapshots(day: int, *backlogs: tuple) -> list[dict]:
        return [
            make_snapshot(
                "Alba",
                f"03-0{day} 0{hour}:00",
                [(A, count)],
                partnership_id=partnership_id,
            )
            for hour, (partnership_id, count) in enumerate(backlogs)
        ]

    rows = make_hourly_snapshots(
        1, (None, 1), (7, 20), (8, 300), (7, 9)
    ) + make_hourly_snapshots(2, (7, 20), (None, 1), (8, 300))
    result_df = compute_unreported_backlog(
        make_dataframe(spark, rows + make_hourly_snapshots(3, (None, 1), (7, 20))), [A]
    )
    assert_same_rows(
        result_df,
        [("Alba", date(2024, 3, 1), 2, 1, 320), ("Alba", date(2024, 3, 2), 2, 20, 300)],
    )


def test_stage_queries_return_all_snapshot_columns(spark, tmp_path):
    extra_fields = {
        "partnership_id": 7,
        "firm_id": 3,
        "active": True,
        "monthly_fee": 9.5,
        "note": "n",
    }
    rows = [
        make_snapshot("Alba", "03-01 06:00", [], **extra_fields),
        make_snapshot("Alba", "03-01 07:00", firm_id=4),
    ]
    input_dir = write_tables(tmp_path, status_snapshots=rows)
    account_json = '{"tradeName":"Alba","taxId":null,"plan":null}'
    assert collect_tuples(stages.earliest_per_day(spark, input_dir)) == [
        (
            "Alba",
            utc_ts("03-01 06:00"),
            date(2024, 3, 1),
            "[]",
            7,
            3,
            account_json,
            True,
            9.5,
            "n",
        )
    ]
    assert collect_tuples(stages.latest_per_day(spark, input_dir)) == [
        (
            "Alba",
            utc_ts("03-01 07:00"),
            date(2024, 3, 1),
            None,
            None,
            4,
            account_json,
            None,
            None,
            None,
        )
    ]
