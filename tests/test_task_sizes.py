"""Task sizes stay bounded as the history grows, and wide rows are not shuffled unnecessarily."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, unix_seconds

from tallyhouse.analytics import counters
from tallyhouse.operators import copies, groups
from tallyhouse.operators.readings import build_daily_series, aggregate_by_client
from tallyhouse.plans import upkeep
from tallyhouse.queries import analytics, load_sql_statements
from tallyhouse.session import configure_session
from tests.checks import assert_same_rows, run_sql
from tests.rows import A, SOURCE_B, make_snapshot, write_tables


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(groups, "SNAPSHOTS_PER_TASK", 100)


@pytest.fixture
def steps_of(capsys):
    """Return a helper that lists a DataFrame's physical plan operators, starting at the scan."""

    def get_operators(df: DataFrame) -> list[str]:
        df.explain("formatted")
        return re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)

    return get_operators


def make_snapshot_history(spark, num_clients: int) -> DataFrame:
    """Build four snapshots per client, all on one day, with counts 0, 0, 1 and 1."""
    entry_exprs = (
        f"named_struct('source', '{source}', 'count', id % 4 div 2)"
        for source in (A, SOURCE_B)
    )
    return spark.range(4 * num_clients, numPartitions=1).selectExpr(
        "named_struct('tradeName', string(id div 4)) AS clientAccount",
        f"array({', '.join(entry_exprs)}) AS counters",
        "timestamp_seconds(id % 4 * 7200) AS ingestion_ts",
    )


@pytest.mark.usefixtures("small_tasks")
def test_daily_series_partition_count_scales_with_history_size(spark):
    cores = spark.sparkContext.defaultParallelism
    for num_tasks in 2 * cores, 4 * cores:
        assert (
            build_daily_series(
                make_snapshot_history(spark, 25 * num_tasks), [A, SOURCE_B]
            ).rdd.getNumPartitions()
            == num_tasks
        )


def test_scans_use_small_splits_unless_overridden(spark, tmp_path):
    with (tmp_path / "large").open("wb") as file:
        file.truncate(64 << 20)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    assert (
        configure_session(session).read.text(str(tmp_path)).rdd.getNumPartitions() == 4
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    assert (
        configure_session(session).read.text(str(tmp_path)).rdd.getNumPartitions() == 2
    )


def test_skewed_group_stays_distributed_and_small_groups_are_colocated(spark):
    skewed_df = spark.range(4_000, numPartitions=4).selectExpr(
        "IF(id % 2 = 0, -1, id % 1000) AS key"
    )

    def with_partition_id(df: DataFrame) -> DataFrame:
        return df.selectExpr("key", "spark_partition_id() AS task")

    partitioned_df = groups.aggregate_by_group(skewed_df, ["key"], with_partition_id)
    assert_same_rows(partitioned_df.select("key"), skewed_df)
    expected = [(-1, 4), *((key, 1) for key in range(1, 1000, 2))]
    assert_same_rows(partitioned_df.distinct().groupBy("key").count(), expected)


def test_intraday_ranges_shuffle_once_before_exploding_sources(spark, steps_of):
    ranges_df = counters.compute_intraday_ranges(
        make_snapshot_history(spark, 1_000), [A, SOURCE_B]
    )
    operators = steps_of(ranges_df)
    assert operators.count("Exchange") == 1 and operators.index(
        "Exchange"
    ) < operators.index("Generate")
    metrics_df = ranges_df.select(
        "first_reading", "last_reading", "low", "high", "readings"
    )
    assert_same_rows(metrics_df, [(0, 1, 0, 1, 4)] * 2_000)


@pytest.mark.usefixtures("small_tasks")
def test_downsampling_sorts_full_rows_only_in_bounded_partitions(spark, steps_of):
    snapshots_df = make_snapshot_history(spark, 1_000)
    downsampled_df = upkeep.downsample_snapshots(snapshots_df, date(2024, 1, 1))
    operators = steps_of(downsampled_df)
    assert operators.count("Exchange") == 1 and operators.index(
        "Exchange"
    ) < operators.index("Sort")
    assert downsampled_df.rdd.getNumPartitions() >= 40
    assert_same_rows(
        downsampled_df,
        snapshots_df.filter("unix_seconds(ingestion_ts) IN (0, 3 * 7200)"),
    )


@pytest.mark.usefixtures("many_partitions")
def test_deduplication_does_not_shuffle_unique_snapshots(spark):
    snapshots_df = make_snapshot_history(spark, 250).union(
        make_snapshot_history(spark, 10)
    )
    deduplicated_df = upkeep.distinct_snapshots(snapshots_df).withColumn(
        "task", spark_partition_id()
    )
    actual = [(row.copies, row.task) for row in deduplicated_df.collect()]
    assert sorted(count for count, _ in actual) == [1] * 960 + [2] * 40
    assert len({partition_id for count, partition_id in actual if count == 1}) == 1


def test_deduplication_handles_hash_and_bitmap_collisions(spark, monkeypatch):
    monkeypatch.setattr(copies, "_WORDS", 1)
    colliding_rows = [
        ("x", None, {"k": 1}),
        (None, "x", {"k": 1}),
        (None, "x", {"k": 2}),
    ]
    unique_rows = colliding_rows + [(str(i), "once", None) for i in range(200)]
    duplicated_rows = [
        (None, None, None),
        *((str(i), "twice", {"k": 1}) for i in range(30)),
    ]
    input_rows = [(*row, None) for row in unique_rows + duplicated_rows] + [
        (*row, 4) for row in duplicated_rows
    ]
    input_df = spark.createDataFrame(
        input_rows, "`a.b` string, c string, d map<string, int>, copies long"
    )
    expected = [(*row, 1) for row in unique_rows] + [
        (*row, 5) for row in duplicated_rows
    ]
    assert_same_rows(
        list(map(tuple, upkeep.distinct_snapshots(input_df).collect())), expected
    )


def test_value_history_shuffles_once_before_exploding_sources(spark, steps_of):
    periods_df = counters.build_value_history(
        make_snapshot_history(spark, 1_000), [A, SOURCE_B]
    )
    operators = steps_of(periods_df)
    assert operators.count("Exchange") == 1 and operators.index(
        "Exchange"
    ) < operators.index("Generate")
    metrics_df = periods_df.select("value", "readings", unix_seconds("valid_to"))
    assert_same_rows(metrics_df, [(0, 2, 14_400), (1, 2, None)] * 2_000)


@pytest.mark.usefixtures("small_tasks")
def test_weighted_means_shuffle_readings_once_into_bounded_partitions(
    spark, steps_of, tmp_path
):
    make_snapshot_history(spark, 1_000).write.parquet(path := str(tmp_path / "history"))
    means_df = counters.compute_time_weighted_means(
        spark.read.parquet(path), [A, SOURCE_B]
    )
    operators = steps_of(means_df)
    assert operators.count("Exchange") == 2 and "BroadcastExchange" not in operators
    assert means_df.rdd.getNumPartitions() >= 40
    metrics_df = means_df.selectExpr("covered_micros div 3600000000", "mean_value")
    assert_same_rows(metrics_df, [(24, 20 / 24), (6, 1.0)] * 2_000)


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("most_named, spread_readings", [(2, 8), (1, 4_000)])
def test_skewed_clients_always_use_distributed_aggregation(
    spark, monkeypatch, most_named, spread_readings
):
    monkeypatch.setattr(groups, "_MOST_NAMED", most_named)
    skewed_clients_df = (
        make_snapshot_history(spark, 2).crossJoin(spark.range(100)).drop("id")
    )
    snapshots_df = make_snapshot_history(spark, 1_000).union(skewed_clients_df)
    distributed_df = aggregate_by_client(
        snapshots_df,
        [A],
        lambda small_df: small_df.limit(0),
        lambda skewed_df: skewed_df,
    )
    assert distributed_df.count() == spread_readings


@pytest.mark.parametrize("most_named", [0, 1_000])
def test_weighted_means_handle_skewed_clients_and_edge_case_rows(
    spark, monkeypatch, tmp_path, most_named
):
    # The names and counts are synthetic.
    monkeypatch.setattr(groups, "_MOST_NAMED", most_named)
    rng = random.Random(5)

    def make_random_snapshot(name: str | None) -> dict:
        timestamp = f"03-0{rng.randint(1, 6)} {rng.randrange(24):02}:{rng.choice([0, 10, 30]):02}"
        pairs = [
            (rng.choice([A, SOURCE_B, None]), rng.choice([None, -1, 0, 7, 90]))
            for _ in range(3)
        ]
        return make_snapshot(
            name, timestamp, rng.choice([None, [], [None, *pairs], pairs, pairs])
        )

    rows = list(
        map(
            make_random_snapshot,
            ["Sin nombre"] * 2_000 + ["Alba", "Brisa", "", None] * 8,
        )
    )
    rows += [make_snapshot("Alba", None, [(A, 1)]), *rows[::3]]
    folder = write_tables(tmp_path, status_snapshots=rows)
    expected = run_sql(folder, load_sql_statements()["time_weighted_counters"])
    assert_same_rows(analytics.time_weighted_counters(spark, folder), expected)
