"""Backlog analytics: totals, client rankings, ages and trends.

``queues`` are the counters that measure open work.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    get,
    inline,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from tallyhouse.functions.counts import open_work, total
from tallyhouse.functions.instants import (
    ONE_DAY,
    to_local_date,
    start_of_day,
    week_start,
)
from tallyhouse.operators.counters import stack_values, value_columns, with_backlog
from tallyhouse.operators.readings import (
    SERIES_KEY,
    repartition_by_period,
    build_daily_series,
    get_daily_values,
    extract_readings,
    series_day_window,
    with_previous_values,
)
from tallyhouse.operators.snapshots import (
    CLIENT_DAY_KEY,
    first_snapshots,
    filter_valid_snapshots,
)
from tallyhouse.session import materialize

ALL_QUEUES = "all"


def rollup(snapshots: DataFrame, queue_areas: Mapping[str, str]) -> DataFrame:
    """Aggregate daily backlog and client counts by counter, by area and overall.

    Every level is computed within each client's row, so client counts are plain sums and need no
    distinct count.
    """
    levels: dict[tuple[str, str], list[Column]] = {(ALL_QUEUES, ALL_QUEUES): []}
    for (source, area), value in zip(queue_areas.items(), value_columns(queue_areas)):
        for level in ((area, source), (area, ALL_QUEUES), (ALL_QUEUES, ALL_QUEUES)):
            levels.setdefault(level, []).append(value)

    def summarize_level(area: str, source: str, values: list[Column]) -> Column:
        max_value = array_max(array(*values))
        return struct(
            lit(area).alias("area"),
            lit(source).alias("source"),
            F.sum(total(map(open_work, values))).alias("total"),
            count(max_value).alias("clients"),
            count_if(max_value > 0).alias("clients_with_work"),
        )

    summaries = array(
        *(summarize_level(*level, values) for level, values in levels.items())
    )
    daily_rollups = (
        get_daily_values(snapshots, list(queue_areas))
        .groupBy("date")
        .agg(summaries.alias("levels"))
    )
    return daily_rollups.select("date", inline("levels")).filter(col("clients") > 0)


def rank_top_clients(
    snapshots: DataFrame, queues: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Return each day's top clients by backlog, with their share of the daily total.

    Spark keeps only each task's top rows before it shuffles by day.
    """
    backlogs = with_backlog(first_snapshots(filter_valid_snapshots(snapshots)), queues)
    totals = backlogs.groupBy("date").agg(F.sum("backlog").alias("total"))
    position = row_number().over(
        Window.partitionBy("date").orderBy(desc("backlog"), "client")
    )
    top_clients = backlogs.withColumn("position", position).filter(
        col("position") <= top_n
    )
    share = (col("backlog") / col("total")).alias("share")
    backlogged_clients = top_clients.filter(col("backlog") > 0)
    return backlogged_clients.join(totals, "date").select(
        "date", "position", "client", "backlog", share
    )


def detect_spikes(
    snapshots: DataFrame,
    queues: Sequence[str],
    min_value: int = 20,
    factor: float = 4,
    baseline_days: int = 28,
    min_baseline_days: int = 14,
) -> DataFrame:
    """Return the daily values that exceed ``factor`` times the client's trailing median."""
    num_days = array_size("baseline")
    sorted_baseline = sort_array("baseline")
    lower, upper = (
        get(sorted_baseline, (n / 2).cast("int")) for n in (num_days - 1, num_days)
    )
    median = (lower.cast("double") + upper) / 2
    return (
        build_daily_series(snapshots, queues)
        .withColumn(
            "baseline",
            collect_list("value").over(series_day_window(-baseline_days, -1)),
        )
        .filter((col("value") >= min_value) & (num_days >= min_baseline_days))
        .filter(col("value") > factor * median)
        .select(
            *CLIENT_DAY_KEY,
            "source",
            "value",
            num_days.cast("long").alias("baseline_days"),
            median.alias("baseline_median"),
        )
    )


def compute_trends(
    snapshots: DataFrame, queues: Sequence[str], min_days: int = 7
) -> DataFrame:
    """Compute the least-squares slope of each client's queues, in counts per calendar day."""
    # Use exact sums: in floating point, one huge count would give a flat series a nonzero slope.
    n = count("*")
    x = unix_date("date").cast("long")
    y = col("value").cast("decimal(19)")
    numerator = n * F.sum(x * y) - F.sum(x) * F.sum(y)
    slope = try_divide(numerator.cast("double"), n * F.sum(x * x) - F.sum(x) * F.sum(x))
    return (
        build_daily_series(snapshots, queues)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("days"),
            avg("value").alias("mean_value"),
            when(F.abs(slope) >= 1e-9, slope).otherwise(0.0).alias("slope"),
        )
        .filter(col("days") >= min_days)
    )


def compute_backlog_ages(
    snapshots: DataFrame, queues: Sequence[str], today: date
) -> DataFrame:
    """For each non-empty queue at the end of ``today``, compute how long it has been non-empty."""
    snapshots_to_date = snapshots.filter(
        col("ingestion_ts") < start_of_day(today + ONE_DAY)
    )
    is_empty = col("value") <= 0
    was_empty = open_work("previous") == 0
    return (
        stack_values(
            with_previous_values(extract_readings(snapshots_to_date, queues), queues),
            queues,
            "previous",
        )
        .groupBy(*SERIES_KEY)
        .agg(
            max_by("value", "read_at").alias("value"),
            F.max("read_at").alias("last_seen"),
            F.max(when(is_empty, col("read_at"))).alias("last_clear_at"),
            F.max(when(was_empty, col("read_at"))).alias("open_since"),
        )
        .filter(~is_empty)
        .withColumn(
            "age_days",
            datediff(to_local_date("last_seen"), to_local_date("open_since")),
        )
    )


def compute_weekly_flow(snapshots: DataFrame, queues: Sequence[str]) -> DataFrame:
    """Compute the backlog added to and cleared from each client's queues per UTC week."""
    backlog = open_work("value")
    delta = when(col("previous").isNotNull(), backlog - open_work("previous"))
    readings = with_previous_values(extract_readings(snapshots, queues), queues)
    return (
        stack_values(
            repartition_by_period(
                readings, "week_start", week_start(to_local_date("read_at"))
            ),
            queues,
            "previous",
        )
        .groupBy(*SERIES_KEY, "week_start")
        .agg(
            F.sum(open_work(delta)).alias("added"),
            F.sum(open_work(-delta)).alias("cleared"),
            max_by(backlog, "read_at").alias("closing"),
        )
    )


def find_frequent_long_queue_sets(
    snapshots: DataFrame,
    queues: Sequence[str],
    min_length: int = 20,
    min_percent: int = 5,
) -> DataFrame:
    """Find sets of queues that all reach ``min_length`` on at least ``min_percent`` of client-days.

    FP-growth extends only frequent itemsets, so the cost scales with the size of the result rather
    than the number of possible sets.
    """
    long_queues = [
        when(value >= min_length, name)
        for name, value in zip(queues, value_columns(queues))
    ]
    items = array_compact(array(*long_queues)).cast("array<string>").alias("items")
    transactions = materialize(get_daily_values(snapshots, queues).select(items))
    # Lower the minimum support slightly so rounding cannot drop itemsets exactly at the threshold.
    itemsets = (
        FPGrowth(minSupport=min_percent / 100 * (1 - 1e-9))
        .fit(transactions)
        .freqItemsets
    )
    num_transactions = transactions.count()
    return itemsets.filter(col("freq") * 100 >= num_transactions * min_percent).select(
        array_join(sort_array("items"), ",").alias("sources"),
        array_size("items").alias("set_size"),
        col("freq").alias("client_days"),
        try_divide("freq", lit(num_transactions)).alias("support"),
    )
