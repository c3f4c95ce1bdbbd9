"""Daily and intraday time-series metrics for each client's counters."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    trunc,
    unix_micros,
    when,
    zeroifnull,
)

from tallyhouse.functions.counts import open_work
from tallyhouse.functions.instants import MICROS_PER_DAY, to_local_date, utc_midnight
from tallyhouse.operators.counters import (
    pack_values,
    stack_values,
    value_columns,
    with_values,
)
from tallyhouse.operators.readings import (
    find_counter_runs,
    build_daily_series,
    aggregate_by_client,
    extract_readings,
    series_day_window,
    aggregate_readings,
    with_next_timestamps,
    with_previous_values,
)
from tallyhouse.operators.snapshots import (
    CLIENT_DAY_KEY,
    get_daily_open_close,
    filter_valid_snapshots,
)

SYNC_ERROR = "banking_account_sync_error"


def find_overnight_differences(
    snapshots: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Find opening values that differ from the previous day's closing value.

    These are the cells in which the daily report and the closing report disagree.
    """
    client_days = with_values(
        get_daily_open_close(filter_valid_snapshots(snapshots)), sources, "opening"
    )
    client_window = Window.partitionBy("client").orderBy("date")
    is_consecutive = datediff("date", lag("date").over(client_window)) == 1
    with_previous_closing = (
        with_values(client_days, sources, "closing", "closing")
        .withColumn(
            "previous_closing", when(is_consecutive, lag("closing").over(client_window))
        )
        .filter(col("previous_closing").isNotNull())
    )
    opening = col("value")
    previous_closing = col("previous_closing")
    difference = (opening - previous_closing).alias("difference")
    return (
        stack_values(
            with_previous_closing, sources, "previous_closing", keep_nulls=True
        )
        .filter(~opening.eqNullSafe(previous_closing))
        .select(
            *CLIENT_DAY_KEY,
            "source",
            previous_closing,
            opening.alias("opening"),
            difference,
        )
    )


def compute_daily_changes(snapshots: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return daily values with day-over-day and week-over-week changes and a 7-day rolling mean."""
    value = col("value")
    return build_daily_series(snapshots, sources).select(
        *CLIENT_DAY_KEY,
        "source",
        value,
        (value - F.max(value).over(series_day_window(-1, -1))).alias("day_change"),
        (value - F.max(value).over(series_day_window(-7, -7))).alias("week_change"),
        avg(value).over(series_day_window(-6, 0)).alias("mean_7d"),
    )


def compute_intraday_ranges(snapshots: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return the first, last, lowest and highest reading per counter, client and UTC day."""
    # Rank by value, then earliest time, encoded as one exact number. A struct would force a sort.
    time_of_day = pmod(unix_micros("read_at"), lit(MICROS_PER_DAY))
    rank_key = col("value").cast("decimal(19)") * MICROS_PER_DAY - time_of_day

    def aggregate_ranges(readings: DataFrame) -> DataFrame:
        grouped = stack_values(readings, sources).groupBy(*CLIENT_DAY_KEY, "source")
        return grouped.agg(
            min_by("value", "read_at").alias("first_reading"),
            max_by("value", "read_at").alias("last_reading"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            max_by("read_at", rank_key).alias("high_at"),
            count("*").alias("readings"),
        )

    return aggregate_readings(snapshots, sources, CLIENT_DAY_KEY, aggregate_ranges)


def compute_time_weighted_means(
    snapshots: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Compute each counter's time-weighted mean per UTC day.

    A reading is valid until the next one, capped at 24 hours, so it spans at most two days.
    """
    reading_date = to_local_date("read_at")
    start_micros = unix_micros("read_at")
    midnight_micros = unix_micros(utc_midnight("date"))

    def build_weighted_sums(index: int, value: Column) -> Column:
        duration = least(col("next_micros")[index], "until") - col("since")
        micros = when(value.isNotNull(), greatest(duration, lit(0)))
        weighted = open_work(value).cast("double") * micros
        return struct(F.sum(micros).alias("micros"), F.sum(weighted).alias("weighted"))

    source_sums = array(
        *(
            build_weighted_sums(*indexed)
            for indexed in enumerate(value_columns(sources))
        )
    )

    def compute_daily_sums(readings: DataFrame, sliced: bool = True) -> DataFrame:
        return (
            with_next_timestamps(readings, sources, sliced)
            .withColumn("date", explode(array(reading_date, date_add(reading_date, 1))))
            .withColumn("since", greatest(start_micros, midnight_micros))
            .withColumn("until", least(start_micros, midnight_micros) + MICROS_PER_DAY)
            .groupBy(*CLIENT_DAY_KEY)
            .agg(source_sums.alias("values"))
        )

    daily_sums = aggregate_by_client(
        snapshots,
        sources,
        partial(compute_daily_sums, sliced=False),
        compute_daily_sums,
    )
    covered_micros = col("value.micros")
    mean = (col("value.weighted") / covered_micros).alias("mean_value")
    return (
        stack_values(daily_sums, sources)
        .filter(covered_micros > 0)
        .select(*CLIENT_DAY_KEY, "source", covered_micros.alias("covered_micros"), mean)
    )


def compute_monthly_usage(
    snapshots: DataFrame, running_totals: Sequence[str]
) -> DataFrame:
    """Compute each partnership's usage per UTC month from its running totals.

    A decrease is treated as a counter reset, so the entire new value counts as usage. Negative
    counts are treated as missing.
    """
    key = ["partnership_id"]
    valid_values = pack_values(
        [when(value >= 0, value) for value in value_columns(running_totals)]
    )
    totals = extract_readings(snapshots, running_totals, key).withColumn(
        "values", valid_values
    )
    delta = zeroifnull(col("value") - col("previous"))
    return (
        stack_values(
            with_previous_values(totals, running_totals, key),
            running_totals,
            "previous",
        )
        .groupBy(
            *key, "source", trunc(to_local_date("read_at"), "month").alias("month")
        )
        .agg(
            F.sum(when(delta < 0, col("value")).otherwise(delta)).alias("used"),
            count_if(delta < 0).alias("restarts"),
            max_by("value", "read_at").alias("last_total"),
        )
    )


def build_value_history(snapshots: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history of each client's counters, with a reading count per interval."""
    return find_counter_runs(snapshots, sources, col("value")).select(
        "client",
        "source",
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        col("state").alias("value"),
        col("length").alias("readings"),
    )


def find_fault_episodes(snapshots: DataFrame, source: str = SYNC_ERROR) -> DataFrame:
    """Find each interval in which a client's fault counter stayed above 0, and when it resolved."""
    episodes = find_counter_runs(snapshots, [source], col("value") > 0).filter("state")
    return episodes.select(
        "client",
        col("first_at").alias("started_at"),
        col("last_at").alias("last_error_at"),
        col("next_at").alias("resolved_at"),
        col("length").alias("readings"),
        col("value").alias("peak"),
    )
