"""Compare the skew-aware operators, which split hot keys, with naive reference implementations."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, last, row_number, when

from tallyhouse.operators import timelines
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.numbering import with_row_numbers
from tallyhouse.operators.tasks import repartition_small_scan
from tests.checks import assert_same_rows, collect_tuples
from tests.rows import utc_ts


def make_key_window():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return skewed events (under 1 to over 100 rows per key per hour), sorted by key and time."""
    rng = random.Random(3)
    return [
        (
            key,
            utc_ts("03-01 00:00") + timedelta(seconds=second),
            rng.random() < 0.85,
            rng.randrange(1000),
            rng.choice([None] * 9 + [second]),
        )
        for key, row_count in enumerate([1, 6, 25, 90, 1500])
        for second in sorted(rng.sample(range(12 * 3600), row_count))
    ]


@pytest.fixture(scope="module")
def timeline(spark, events):
    return spark.createDataFrame(
        events, "key int, time timestamp, up boolean, n long, rare long"
    )


@pytest.mark.parametrize("sliced", [False, True])
@pytest.mark.parametrize("later", [False, True])
def test_nearest_non_null_matches_window_function(timeline, later, sliced):
    value_cols = {"near_n": col("n"), "near_rare": col("rare")}
    frame_bounds = (
        (1, Window.unboundedFollowing) if later else (Window.unboundedPreceding, -1)
    )
    nearest_fn = first if later else last
    expected_cols = {
        name: when(
            value.isNotNull(),
            nearest_fn(value, True).over(make_key_window().rowsBetween(*frame_bounds)),
        )
        for name, value in value_cols.items()
    }
    actual_df = timelines.with_nearest_non_null(
        timeline, ["key"], "time", value_cols, later, sliced
    )
    assert_same_rows(actual_df, timeline.withColumns(expected_cols))


@pytest.mark.parametrize("reach", [1, 5])
def test_rolling_aggregate_matches_window_function(timeline, reach):
    expected_df = timeline.withColumn(
        "recent", F.sum("n").over(make_key_window().rowsBetween(-reach, -1))
    )
    actual_df = timelines.with_rolling_aggregate(
        timeline, ["key"], "time", "recent", F.sum("n"), reach
    )
    assert_same_rows(actual_df, expected_df)


def test_row_number_per_key_matches_window_function(timeline):
    expected_df = timeline.withColumn("ordinal", row_number().over(make_key_window()))
    assert_same_rows(
        timelines.with_row_number_per_key(timeline, ["key"], "time", "ordinal"),
        expected_df,
    )


@pytest.mark.parametrize("marked", [False, True])
def test_state_runs_match_itertools_groupby(timeline, events, marked):
    runs = [
        list(rows) for _, rows in groupby(events, lambda event: (event[0], event[2]))
    ]
    expected = []
    for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
        key, first_at, up, *_ = run[0]
        next_at = next_run[0][1] if next_run[0][0] == key else None
        peak = max(row[3] for row in run)
        expected.append((key, up, first_at, run[-1][1], next_at, len(run), peak))
    if marked:
        timeline = timelines.mark_dense_slices(timeline, ["key"], "time")
    assert_same_rows(
        timelines.find_state_runs(timeline, ["key"], "time", "up", peak="n"), expected
    )


def test_row_numbers_follow_sort_order_across_partitions(spark):
    df = spark.range(0, 6000, 3, numPartitions=7).repartitionByRange(6, desc("id"))
    sorted_df = df.sortWithinPartitions(desc("id"))
    assert sorted_df.rdd.getNumPartitions() == 6
    numbered_df = with_row_numbers(sorted_df, "number", start=2)
    assert collect_tuples(numbered_df) == list(zip(range(5997, -1, -3), range(2, 2002)))


def test_row_numbers_skip_empty_partitions(spark):
    sparse_df = spark.range(100, numPartitions=10).filter("id IN (15, 16, 72)")
    assert collect_tuples(with_row_numbers(sparse_df, "number")) == [
        (15, 1),
        (16, 2),
        (72, 3),
    ]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (2000, 2000),
    ]
    actual_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    expected = [(node, 0) for node in range(1, 150)]
    expected += [(node, 500) for node in (*range(501, 600), 999)]
    assert_same_rows(actual_df, expected)


def test_repartition_small_scan_is_noop_with_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df) is df
    assert_same_rows(repartition_small_scan(df.coalesce(1)), df)
