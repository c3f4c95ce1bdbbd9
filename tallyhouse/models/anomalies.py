"""Detect days on which a client's mix of counters deviates from its own baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    datediff,
    desc,
    expm1,
    greatest,
    lag,
    lit,
    median,
    struct,
    when,
)

from tallyhouse.functions.counts import log1p_count
from tallyhouse.operators.numbering import with_row_numbers
from tallyhouse.operators.readings import SERIES_KEY, build_daily_series
from tallyhouse.operators.snapshots import CLIENT_DAY_KEY
from tallyhouse.session import checkpoint_rows, materialize

# Scale a median and a mean absolute deviation to the standard deviation of a normal distribution.
_MEDIAN_TO_SIGMA, _MEAN_TO_SIGMA = 1.4826, 1.2533

# Lower bound on the log-scale spread, so small changes in a stable counter are not flagged.
_MIN_SPREAD = 0.35


def detect_anomalous_days(
    snapshots: DataFrame,
    sources: Sequence[str],
    cumulative_sources: Sequence[str] = (),
    min_score: float = 5.0,
    pooled_days: float = 7.0,
) -> DataFrame:
    """Score every client-day by its mix of ``sources``, and rank those that reach ``min_score``.

    On the log scale, the expected value is the client's baseline for the counter plus a day
    effect, so a day on which all counters are high, or all were cleared, is not anomalous.
    ``score`` is the largest absolute residual in units of the counter's spread (a robust z-score),
    and ``source`` is that counter. Both terms are medians, so outliers cannot mask themselves.

    ``cumulative_sources`` are scored by their daily increment. To support short histories, each
    client's spread is shrunk towards the pooled spread of all clients, which is weighted as
    ``pooled_days`` days of history.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    day_window = Window.partitionBy(*CLIENT_DAY_KEY)
    log_value = col("level")
    residual = col("departure")
    num_days = col("days_known")
    client_spread = _MEDIAN_TO_SIGMA * median(F.abs(residual)).over(series_window)
    residuals = materialize(
        _with_daily_increments(
            build_daily_series(snapshots, sources), cumulative_sources
        )
        .withColumn("level", log1p_count(col("value")))
        .withColumn("lift", log_value - median(log_value).over(series_window))
        .withColumn("departure", col("lift") - median("lift").over(day_window))
        .withColumns(
            {"days_known": count("*").over(series_window), "own": client_spread}
        )
        .drop("level", "lift")
    )
    pooled_spreads = residuals.groupBy("source").agg(
        (_MEAN_TO_SIGMA * avg(F.abs(residual))).alias("pooled")
    )
    spread = (num_days * col("own") + pooled_days * col("pooled")) / (
        num_days + pooled_days
    )
    expected = greatest(expm1(log_value - residual), lit(0.0)).alias("expected")
    anomalies = (
        # Broadcast one row per source. A shuffle would send each source's full history to one task.
        residuals.join(broadcast(pooled_spreads), "source")
        .withColumn("level", log1p_count(col("value")))
        .withColumn("score", F.abs(residual) / greatest(spread, lit(_MIN_SPREAD)))
        .filter(col("score") >= min_score)
        .groupBy(*CLIENT_DAY_KEY)
        .agg(F.max(struct("score", "source", "value", expected)).alias("worst"))
        .select(*CLIENT_DAY_KEY, "worst.*")
    )
    ranked = with_row_numbers(
        checkpoint_rows(anomalies).orderBy(desc("score"), *CLIENT_DAY_KEY), "rank"
    )
    return ranked.select("rank", *anomalies.columns)


def _with_daily_increments(
    series: DataFrame, cumulative_sources: Sequence[str]
) -> DataFrame:
    """Convert cumulative counters to daily increments, treating a decrease as a reset to 0."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    value = col("value").cast("double")
    previous = lag(value).over(window)
    elapsed = datediff("date", lag("date").over(window))
    increment = when(value < previous, value).otherwise(value - previous) / elapsed
    adjusted_value = when(col("source").isin(*cumulative_sources), increment).otherwise(
        value
    )
    return series.withColumn("value", adjusted_value).filter(col("value").isNotNull())
