"""Predict each client's next opening backlog.

Work accumulates daily and is cleared in bursts. The next opening backlog therefore tracks today's
closing backlog but reverts towards the client's baseline, more strongly the earlier in the day the
last poll was. A single log-scale linear model is fitted across all clients.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    date_add,
    expm1,
    greatest,
    lead,
    least,
    lit,
    log1p,
    unix_date,
    weekday,
    when,
)

from tallyhouse.functions.instants import SECONDS_PER_DAY, seconds_between, utc_midnight
from tallyhouse.operators.counters import sum_backlog, with_values
from tallyhouse.operators.snapshots import get_daily_open_close, filter_valid_snapshots
from tallyhouse.session import checkpoint_rows

# Length in days of the rolling window for a client's baseline.
_BASELINE_DAYS = 28

# The logarithm of the largest backlog that can be stored.
_MAX_LOG_BACKLOG = math.log(2**63)


def forecast_backlog(
    snapshots: DataFrame, queues: Sequence[str], start_date: date
) -> DataFrame:
    """Train on the days before ``start_date`` and make one-day-ahead forecasts from then on.

    Returns the ``previous`` day's opening backlog, the ``actual`` one and the ``predicted`` one.
    Without training data, the prediction falls back to the previous backlog.
    """
    examples = checkpoint_rows(_build_examples(snapshots, queues)).withColumns(
        {"features": array_to_vector("features"), "label": log1p("actual")}
    )
    training_set = examples.filter(F.col("date") < start_date)
    scoring_set = examples.filter(F.col("date") >= start_date)
    if training_set.isEmpty():
        scored = scoring_set.withColumn("prediction", log1p("previous"))
    else:
        scored = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(training_set)
            .transform(scoring_set)
        )
    clipped = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_BACKLOG))
    return scored.select(
        "client", "date", "previous", "actual", expm1(clipped).alias("predicted")
    )


def _build_examples(snapshots: DataFrame, queues: Sequence[str]) -> DataFrame:
    """Build one example per client-day that follows an observed day, using that day's features."""
    daily = get_daily_open_close(filter_valid_snapshots(snapshots))
    backlog_cols = ("opening", "closing")
    for col in backlog_cols:
        daily = with_values(daily, queues, counters=col, name=col)
    daily = daily.repartition("client").withColumns(
        {col: sum_backlog(queues, col) for col in backlog_cols}
    )
    client_window = Window.partitionBy("client").orderBy(unix_date("date"))
    baseline_window = client_window.rangeBetween(1 - _BASELINE_DAYS, 0)
    next_day = date_add("date", 1)
    has_next_day = lead("date").over(client_window) == next_day
    labelled = daily.withColumns(
        {
            "usual": avg((log1p("opening") + log1p("closing")) / 2).over(
                baseline_window
            ),
            "actual": when(has_next_day, lead("opening").over(client_window)),
        }
    )
    return labelled.filter(F.col("actual").isNotNull()).select(
        "client",
        next_day.alias("date"),
        F.col("opening").alias("previous"),
        "actual",
        array(*_build_features()).cast("array<double>").alias("features"),
    )


def _build_features() -> list[Column]:
    baseline = F.col("usual")
    # A backlog of exactly 0 more often indicates missing counters than completed work.
    is_zero = F.col("closing") == 0
    closing_deviation = when(~is_zero, log1p("closing") - baseline).otherwise(0.0)
    opening_deviation = when(
        F.col("opening") > 0, log1p("opening") - baseline
    ).otherwise(0.0)
    unobserved_fraction = (
        1 - seconds_between("opened_at", "closed_at") / SECONDS_PER_DAY
    )
    remaining_fraction = (
        1 - seconds_between(utc_midnight("date"), "closed_at") / SECONDS_PER_DAY
    )
    is_weekend = (weekday("date") >= 5).cast("int")
    base_terms = [lit(1.0), closing_deviation, least(closing_deviation, lit(0.0))]
    time_features = [unobserved_fraction, remaining_fraction, is_weekend]
    return [
        baseline,
        opening_deviation,
        is_zero.cast("int"),
        is_zero.cast("int") * opening_deviation,
        *base_terms[1:],
        *(term * feature for term in base_terms for feature in time_features),
    ]
