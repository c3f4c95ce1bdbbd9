"""Compare sketch-based estimates with exact counts."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tallyhouse.analytics.presence import estimate_active_clients, build_daily_sketches
from tallyhouse.audits.identity import find_frequent_names
from tallyhouse.queries import analytics, audits
from tests.checks import select, collect_tuples


@pytest.fixture(params=["sf0.01", "awkward"])
def data(request, data_folders) -> str:
    return data_folders[request.param]


def test_active_client_estimates_are_within_five_percent(spark, data):
    exact_rows = select(
        data,
        """SELECT day, count(*) FILTER (date = day),
            count(DISTINCT client) FILTER (date = day),
            count(DISTINCT client) FILTER (date > day - 7), count(DISTINCT client)
        FROM (SELECT DISTINCT date AS day FROM valid) JOIN valid ON date BETWEEN day - 27 AND day
        GROUP BY day""",
    )
    estimates = sorted(collect_tuples(analytics.approx_active_clients(spark, data)))
    for estimate, exact in zip(estimates, sorted(exact_rows), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def test_active_client_estimates_are_accurate_at_high_cardinality(spark):
    snapshots_df = spark.range(400_000).selectExpr(
        "named_struct('tradeName', string(id % 300000)) AS clientAccount",
        "timestamp_seconds(id div 200000 * 86400) AS ingestion_ts",
    )
    second_day = max(
        collect_tuples(
            estimate_active_clients(build_daily_sketches(snapshots_df), spans=(1, 2))
        )
    )
    assert second_day[:2] == (date(1970, 1, 2), 200_000)
    assert second_day[2:] == pytest.approx((200_000, 300_000), rel=0.03)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    groups = select(
        data,
        """SELECT source, date_trunc('week', date)::DATE, list(value ORDER BY value)
        FROM listed_entries WHERE origin = 'history' GROUP BY ALL""",
    )
    estimates = sorted(collect_tuples(analytics.approx_counter_quantiles(spark, data)))
    for estimate, (source, week, counts) in zip(estimates, sorted(groups), strict=True):
        n = len(counts)
        assert estimate[:3] == (source, week, n)
        assert list(estimate[3:]) == sorted(estimate[3:])
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:]):
            min_rank = bisect_left(counts, value) + 1
            max_rank = bisect_right(counts, value)
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def assert_heavy_hitters(reported: list[tuple], exact_counts: dict[str, int]) -> None:
    n = sum(exact_counts.values())
    assert {name for name, count in exact_counts.items() if count >= 0.005 * n} <= {
        row[0] for row in reported
    }
    for name, estimate, total in reported:
        assert total == n
        assert exact_counts[name] >= 0.0025 * n >= abs(estimate - exact_counts[name])


def test_frequent_name_estimates_are_within_error_bounds(spark, data):
    counts_sql = (
        "SELECT clientAccount.tradeName, count(*) FROM status_snapshots GROUP BY ALL"
    )
    exact_counts = {
        name: count for name, count in select(data, counts_sql) if name is not None
    }
    assert_heavy_hitters(
        collect_tuples(audits.approx_heavy_trade_names(spark, data)), exact_counts
    )


def test_finds_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 200 = 0 THEN 'just heavy' WHEN id % 401 = 0 THEN 'just light'
        WHEN id % 3 = 0 THEN '' ELSE string(id) END"""
    names_df = spark.range(300_000).selectExpr(f"{name_expr} AS tradeName")
    reported = collect_tuples(
        find_frequent_names(names_df.selectExpr("struct(tradeName) AS clientAccount"))
    )
    assert {row[0] for row in reported} == {"", "just heavy"}
    assert_heavy_hitters(
        reported, dict(collect_tuples(names_df.groupBy("tradeName").count()))
    )
