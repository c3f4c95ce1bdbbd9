"""Predict client churn: which clients are about to drop out of the snapshots.

Before a client drops out, incoming work declines and the backlog stops being cleared. The model is
trained on earlier scoring days whose labels were already known on the current scoring day.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    datediff,
    explode,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.counts import open_work, total
from tallyhouse.operators.counters import value_columns
from tallyhouse.operators.readings import get_daily_values
from tallyhouse.schemas import REPORT_SOURCES
from tallyhouse.session import checkpoint_rows

# A client is scored if it was seen in the week up to the scoring day, and has dropped out if it is
# not seen in the second week after it.
_DAYS_PER_WEEK = 7
HORIZON = timedelta(weeks=2)


def predict_dropout_risk(
    snapshots: DataFrame,
    scoring_day: date,
    sources: Sequence[str] = REPORT_SOURCES,
    training_lags: Sequence[int] = (0, 3, 7, 10),
) -> DataFrame:
    """Predict each active client's dropout ``risk`` using only snapshots up to ``scoring_day``.

    ``dropped_out`` is the actual outcome, for model evaluation. It is valid only once the history
    extends two weeks past the scoring day.

    ``training_lags`` bounds the training set to one row per client and lag, where a lag is a number
    of days before the last day with a known outcome. Each row's features use the client's full
    history up to that day.
    """
    if min(training_lags, default=-1) < 0:
        raise ValueError(
            "Training needs at least one day, and none whose outcome is still open."
        )
    days = [
        scoring_day,
        *(scoring_day - HORIZON - timedelta(lag) for lag in set(training_lags)),
    ]
    examples = checkpoint_rows(
        _build_examples(_compute_daily_activity(snapshots, sources), days)
    )
    examples = examples.withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("dropped_out").cast("double"),
        }
    )
    training_set = examples.filter(F.col("scoring_day") < scoring_day)
    scoring_set = examples.filter(F.col("scoring_day") == scoring_day)

    base_rate = training_set.agg(avg("label")).first()[0] or 0.0
    if 0 < base_rate < 1:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(
            training_set
        )
        scored = model.transform(scoring_set)
        risk = vector_to_array(F.col("probability"))[1]
    else:
        scored, risk = scoring_set, lit(base_rate)
    return scored.select("client", "last_seen_on", "dropped_out", risk.alias("risk"))


def _compute_daily_activity(snapshots: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Compute activity per client-day, relative to the client's previous observed day.

    ``inflow`` is the counters' mean log daily increase; ``clearing`` is the share that decreased.
    """
    client_window = Window.partitionBy("client").orderBy("date")
    daily_values = get_daily_values(snapshots, sources).withColumns(
        {
            "before": F.lag("values").over(client_window),
            "elapsed": datediff("date", F.lag("date").over(client_window)),
        }
    )
    deltas = [
        (value.cast("double") - F.col("before")[index]) / F.col("elapsed")
        for index, value in enumerate(value_columns(sources))
    ]
    num_deltas = total(delta.isNotNull().cast("int") for delta in deltas)
    log_increase = total(log1p(open_work(delta)) for delta in deltas)
    num_decreases = total(when(delta < 0, 1).otherwise(0) for delta in deltas)
    return daily_values.select(
        "client",
        "date",
        try_divide(log_increase, num_deltas).alias("inflow"),
        try_divide(num_decreases, num_deltas).alias("clearing"),
    )


def _build_examples(activity: DataFrame, scoring_days: list[date]) -> DataFrame:
    """Build one labelled example per scoring day and client seen in the week up to that day."""
    age = F.col("age")

    def in_lookback(min_age: int, max_age: int, value: Column | str) -> Column:
        """Return ``value`` if ``min_age`` to ``max_age`` days before the scoring day, else null."""
        return when(
            age.between(min_age, max_age),
            F.col(value) if isinstance(value, str) else value,
        )

    def compute_trend(metric: str, recent_days: int) -> Column:
        """Return the log ratio of a metric's recent mean to its mean before the last two weeks."""
        recent_mean = avg(in_lookback(0, recent_days - 1, metric))
        baseline_mean = avg(when(age >= 2 * _DAYS_PER_WEEK, F.col(metric)))
        return log((recent_mean + 0.02) / (baseline_mean + 0.02))

    days_since_seen = F.min(in_lookback(0, _DAYS_PER_WEEK - 1, age))
    tenure_days = F.max(age)
    last_cleared = F.min(when((age >= 0) & (F.col("clearing") > 0.2), age))
    days_since_cleared = least(
        coalesce(last_cleared, tenure_days), lit(3 * _DAYS_PER_WEEK)
    )
    features = [
        days_since_seen,
        days_since_cleared,
        avg(in_lookback(0, _DAYS_PER_WEEK - 1, "inflow")),
        avg(in_lookback(0, _DAYS_PER_WEEK - 1, "clearing")),
        avg(in_lookback(0, 2 * _DAYS_PER_WEEK - 1, "clearing")),
        compute_trend("inflow", 3),
        compute_trend("inflow", _DAYS_PER_WEEK),
        compute_trend("clearing", _DAYS_PER_WEEK),
    ]
    future_active_days = count(
        in_lookback(-2 * _DAYS_PER_WEEK, -_DAYS_PER_WEEK - 1, "date")
    )
    return (
        activity.withColumn("scoring_day", explode(lit(scoring_days)))
        .withColumn("age", datediff("scoring_day", "date"))
        .filter(age >= -2 * _DAYS_PER_WEEK)
        .groupBy("client", "scoring_day")
        .agg(
            F.max(in_lookback(0, _DAYS_PER_WEEK - 1, "date")).alias("last_seen_on"),
            (future_active_days == 0).alias("dropped_out"),
            array(*(zeroifnull(col).cast("double") for col in features)).alias(
                "features"
            ),
        )
        .filter(F.col("last_seen_on").isNotNull())
    )
