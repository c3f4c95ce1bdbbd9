"""Counter time series at two granularities.

A *daily value* comes from a client's opening snapshot of the day, as in the report. A *reading* is
the maximum count for a source across all snapshots with the same key and timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, unix_micros, when

from tallyhouse.operators.counters import (
    pack_values,
    pivot_counters,
    stack_values,
    unnest_counters,
    value_columns,
    with_values,
)
from tallyhouse.operators.groups import (
    Aggregator,
    aggregate_by_group,
    estimate_partitions_and_skewed_keys,
    estimate_partition_count,
)
from tallyhouse.operators.snapshots import (
    CLIENT_KEY,
    CLIENT_DAY_KEY,
    TRADE_NAME,
    first_snapshots,
    filter_valid_snapshots,
)
from tallyhouse.operators.timelines import (
    lag_within_slice,
    mark_dense_slices,
    find_state_runs,
    with_nearest_non_null,
)

SERIES_KEY = ("client", "source")


def get_daily_values(snapshots: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return ``client``, ``date`` and the ``values`` of each day's opening snapshot."""
    return with_values(
        first_snapshots(filter_valid_snapshots(snapshots)), sources
    ).drop("ingested_at")


def build_daily_series(snapshots: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return ``client``, ``date``, ``source`` and ``value``, partitioned by client.

    A client has at most one row per source and calendar day, so windows and aggregations over its
    series are small and need no further shuffle.
    """
    num_partitions = estimate_partition_count(snapshots.sparkSession, snapshots.count())
    return stack_values(
        get_daily_values(snapshots, sources).repartition(num_partitions, "client"),
        sources,
    )


def series_day_window(start: int, end: int) -> WindowSpec:
    """Return a daily series window from ``start`` to ``end`` calendar days after the current row."""
    window = Window.partitionBy(*SERIES_KEY).orderBy(unix_date("date"))
    return window.rangeBetween(start, end)


def extract_readings(
    snapshots: DataFrame, sources: Sequence[str], key_cols: Sequence[str] = CLIENT_KEY
) -> DataFrame:
    """Return the key columns, ``read_at`` and the ``values`` at that timestamp."""
    entries = unnest_counters(filter_valid_snapshots(snapshots, key_cols))
    readings = pivot_counters(entries, [*key_cols, "ingested_at"], sources)
    return readings.withColumnRenamed("ingested_at", "read_at")


def aggregate_readings(
    snapshots: DataFrame,
    sources: Sequence[str],
    group_cols: Sequence[str],
    aggregator: Aggregator,
    skew_aggregator: Aggregator | None = None,
) -> DataFrame:
    """Run ``aggregate_by_group`` on the readings and their ``date``, by client or client and date.

    Only each snapshot's values are shuffled, not the many per-source rows derived from them.
    """
    max_values = pack_values([F.max(value) for value in value_columns(sources)])

    def wrap_aggregator(func: Aggregator) -> Aggregator:
        return lambda df: func(df.groupBy(*CLIENT_DAY_KEY, "read_at").agg(max_values))

    valid = filter_valid_snapshots(snapshots).withColumnRenamed(
        "ingested_at", "read_at"
    )
    aggregators = map(wrap_aggregator, (aggregator, skew_aggregator or aggregator))
    return aggregate_by_group(with_values(valid, sources), group_cols, *aggregators)


def aggregate_by_client(
    snapshots: DataFrame,
    sources: Sequence[str],
    aggregator: Aggregator,
    skew_aggregator: Aggregator,
) -> DataFrame:
    """Repartition the readings by client into bounded partitions and apply ``aggregator``.

    Its per-client windows and aggregations then need no further shuffle. Readings of skewed clients
    stay distributed and go to ``skew_aggregator``. Clients are counted eagerly, in a scan of the
    name and timestamp columns.
    """
    num_partitions, skewed_clients = estimate_partitions_and_skewed_keys(
        filter_valid_snapshots(snapshots), "client"
    )
    if skewed_clients is None:
        return skew_aggregator(extract_readings(snapshots, sources))
    is_skewed = col(TRADE_NAME).isin(skewed_clients)
    non_skewed = aggregator(
        extract_readings(snapshots.filter(~is_skewed), sources).repartition(
            num_partitions, *CLIENT_KEY
        )
    )
    if not skewed_clients:
        return non_skewed
    return non_skewed.unionByName(
        skew_aggregator(extract_readings(snapshots.filter(is_skewed), sources))
    )


def with_previous_values(
    readings: DataFrame, sources: Sequence[str], key_cols: Sequence[str] = CLIENT_KEY
) -> DataFrame:
    """Add ``previous``: each source's previous reading, aligned with ``values``."""
    return _with_nearest_array(
        readings, key_cols, value_columns(sources), "previous", later=False
    )


def with_next_timestamps(
    readings: DataFrame, sources: Sequence[str], sliced: bool = True
) -> DataFrame:
    """Add ``next_micros``: the Unix time of each source's next reading, aligned with ``values``."""
    micros = unix_micros("read_at")
    timestamps = [when(value.isNotNull(), micros) for value in value_columns(sources)]
    return _with_nearest_array(
        readings, CLIENT_KEY, timestamps, "next_micros", later=True, sliced=sliced
    )


def repartition_by_period(
    readings: DataFrame, period_col: str, period_expr: Column
) -> DataFrame:
    """Add a period column, such as the day, and rebalance the readings by client and period.

    Use this for results with one row per source and period. Shuffling the readings is cheaper than
    shuffling their many partial sums, and leaves all task memory to the aggregation. Spark splits
    any period that is too large for one task.
    """
    return readings.withColumn(period_col, period_expr).hint(
        "rebalance", "client", period_col
    )


def explode_readings(readings: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return one row per reading, with ``source`` and ``value``, ready for ``find_reading_runs``.

    ``preceding`` is the source's value at the client's previous timestamp, if that row is in the
    same stretch (see ``mark_dense_slices``).
    """
    marked = mark_dense_slices(readings, CLIENT_KEY, "read_at")
    lagged = marked.withColumn(
        "preceding", lag_within_slice("values", CLIENT_KEY, "read_at")
    )
    return stack_values(lagged, sources, "preceding")


def find_reading_runs(
    series: DataFrame, state: Column, sliced: bool = True
) -> DataFrame:
    """Find runs per client and source in which ``state``, a function of ``value``, is constant.

    Readings with a null ``state`` are skipped. ``value`` becomes the maximum over the run.
    """
    states = series.withColumn("state", state).filter(col("state").isNotNull())
    return find_state_runs(
        states, SERIES_KEY, "read_at", "state", peak="value", sliced=sliced
    )


def find_counter_runs(
    snapshots: DataFrame, sources: Sequence[str], state: Column
) -> DataFrame:
    """Apply ``find_reading_runs`` to snapshots, time-slicing only clients too large for a task."""

    def find_unsliced_runs(readings: DataFrame) -> DataFrame:
        return find_reading_runs(stack_values(readings, sources), state, sliced=False)

    def find_sliced_runs(readings: DataFrame) -> DataFrame:
        return find_reading_runs(explode_readings(readings, sources), state)

    return aggregate_readings(
        snapshots, sources, CLIENT_KEY, find_unsliced_runs, find_sliced_runs
    )


def _with_nearest_array(
    readings: DataFrame,
    key_cols: Sequence[str],
    columns: Sequence[Column],
    output_col: str,
    later: bool,
    sliced: bool = True,
) -> DataFrame:
    series = {f"_{index}": column for index, column in enumerate(columns)}
    nearest = with_nearest_non_null(
        readings, key_cols, "read_at", series, later, sliced
    )
    return nearest.withColumn(
        output_col, pack_values([col(name) for name in series])
    ).drop(*series)
