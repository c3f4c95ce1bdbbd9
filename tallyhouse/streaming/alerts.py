"""Queue backlog alerts, recomputed when late readings arrive."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.instants import to_local_date, week_start
from tallyhouse.operators.counters import stack_values
from tallyhouse.operators.readings import (
    SERIES_KEY,
    find_reading_runs,
    explode_readings,
    extract_readings,
)
from tallyhouse.session import cached, staged
from tallyhouse.sinks.table import Table
from tallyhouse.streaming.runner import build_table_writer, append_to_state_table

# Alerts are partitioned by closing week. The partition for open alerts sorts after all weeks.
_OPEN_STATUS = "open"

_ALERT_KEY = (*SERIES_KEY, "opened_at")


@dataclass(frozen=True)
class AlertRule:
    """Thresholds that open an alert at or above ``open_from`` and close it below ``close_below``.

    This hysteresis prevents alerts from flapping when a queue hovers near the threshold.
    """

    queues: Sequence[str]
    open_from: int = 100
    close_below: int = 50


def find_alerts(series: DataFrame, rule: AlertRule) -> DataFrame:
    """Compute alerts from a series of readings, assuming no alert is initially open.

    Readings between the thresholds are ignored. Each remaining run of high readings is one alert.
    """
    value = col("value")
    is_high = when(value >= rule.open_from, True).when(value < rule.close_below, False)
    closed_in = coalesce(
        week_start(to_local_date("next_at")).cast("string"), lit(_OPEN_STATUS)
    )
    alerts = find_reading_runs(series, is_high).filter("state")
    return alerts.select(
        *SERIES_KEY,
        col("first_at").alias("opened_at"),
        col("next_at").alias("closed_at"),
        value.alias("peak"),
        col("last_at").alias("last_high_at"),
        closed_in.alias("closed_in"),
    )


def backlog_alerts(
    snapshots: DataFrame, path: str, rule: AlertRule
) -> DataStreamWriter:
    """Return a writer that maintains a table of all open and closed alerts.

    A late reading can open, close, split or merge alerts, so readings are saved in a state table.
    Each micro-batch reprocesses stored readings and alerts only as far back as its data requires.
    """

    def process_batch(batch_df: DataFrame, alerts_table: Table) -> None:
        alerts_table.require_note(
            "rule", [list(rule.queues), rule.open_from, rule.close_below]
        )
        with cached(
            extract_readings(batch_df, rule.queues).withColumn(
                "date", to_local_date("read_at")
            )
        ) as new_readings:
            history_table = append_to_state_table(
                new_readings, alerts_table, "_readings"
            )
            if not alerts_table.exists:
                series = _drop_consecutive_lows(
                    explode_readings(new_readings, rule.queues), rule
                )
                alerts_table.upsert(find_alerts(series, rule), _ALERT_KEY)
                return
            with staged(
                alerts_table.spark, _find_affected_series(new_readings, rule)
            ) as affected_series:
                _recompute_alerts(alerts_table, affected_series, history_table, rule)

    counter_snapshots = snapshots.select("clientAccount", "counters", "ingestion_ts")
    return build_table_writer(counter_snapshots, path, "closed_in", process_batch)


def _drop_consecutive_lows(series: DataFrame, rule: AlertRule) -> DataFrame:
    """Drop low readings that follow another low to shrink the sort. They cannot close an alert."""
    both_low = greatest("value", "preceding") < min(rule.close_below, rule.open_from)
    return series.filter(col("preceding").isNull() | ~both_low)


def _find_affected_series(new_readings: DataFrame, rule: AlertRule) -> DataFrame:
    """Return the timestamps of the first new reading and first new low reading for each series."""
    low_at = when(col("value") < rule.close_below, col("read_at"))
    return (
        stack_values(new_readings, rule.queues)
        .groupBy(*SERIES_KEY)
        .agg(F.min("read_at").alias("since"), F.min(low_at).alias("first_low_at"))
    )


def _recompute_alerts(
    alerts_table: Table,
    affected_series: DataFrame,
    history_table: Table,
    rule: AlertRule,
) -> None:
    """Replay each affected series from its first new reading and replace alerts from that point.

    An alert open at that point is represented by a single reading with its peak value. It is
    replayed from its start only if a late low reading may have split it and invalidated that peak.
    """
    first_week = affected_series.agg(week_start(to_local_date(F.min("since")))).first()[
        0
    ]
    if first_week is None:
        return
    existing_alerts = alerts_table.read(
        alerts_table.partitions_from(first_week),
        among=affected_series.select(*SERIES_KEY),
    )
    is_unaffected = (col("closed_at") < col("since")).eqNullSafe(True)
    affected_alerts = existing_alerts.join(affected_series, list(SERIES_KEY)).filter(
        ~is_unaffected
    )
    active_alerts = affected_alerts.filter(col("opened_at") < col("since"))
    may_split = (col("first_low_at") < col("last_high_at")).eqNullSafe(True)

    replay_starts = (
        affected_series.select(*SERIES_KEY, "since")
        .union(active_alerts.filter(may_split).select(*SERIES_KEY, "opened_at"))
        .groupBy(*SERIES_KEY)
        .agg(F.min("since").alias("start"))
    )
    days = history_table.partitions_from(
        replay_starts.agg(to_local_date(F.min("start"))).first()[0]
    )
    client_readings = history_table.read(
        days, among=affected_series.select("client").distinct()
    )
    replay_readings = (
        stack_values(client_readings, rule.queues)
        .join(replay_starts, list(SERIES_KEY))
        .filter(col("read_at") >= col("start"))
        .groupBy(*SERIES_KEY, "read_at")
        .agg(F.max("value").alias("value"))
        .union(
            active_alerts.filter(~may_split).select(*SERIES_KEY, "opened_at", "peak")
        )
    )
    alerts_table.upsert(
        find_alerts(replay_readings, rule), _ALERT_KEY, instead_of=affected_alerts
    )
