"""Point-in-time views of past report runs, computed without rebuilding each run's report.

A run includes snapshots timestamped up to its start time. Its run date is the UTC date of that time.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.instants import to_local_date, seconds_between, utc_midnight
from tallyhouse.operators.counters import with_backlog, with_values
from tallyhouse.operators.schedule import join_next_run, join_runs_within
from tallyhouse.operators.snapshots import (
    get_daily_open_close,
    last_snapshots,
    filter_valid_snapshots,
    with_adjacent_days,
)
from tallyhouse.plans.report import ReportOptions, expand_values_to_columns


def get_past_carried_rows(
    snapshots: DataFrame, report_runs: DataFrame, options: ReportOptions
) -> DataFrame:
    """Return the rows each run carried forward from the previous day, which later runs drop."""
    runs = report_runs.withColumn("date", to_local_date("started_at", options.zone))
    client_days = get_daily_open_close(
        filter_valid_snapshots(snapshots, zone=options.zone)
    )
    not_seen_yet = coalesce(col("next_opened_at") > col("started_at"), lit(True))
    carried = (
        with_adjacent_days(with_values(client_days, options.sources, "closing"))
        .withColumn("date", date_add("date", 1))
        .join(runs, "date")
        .filter(not_seen_yet)
        .select(
            "run_id", "client", col("closed_at").alias("ingested_at"), "date", "values"
        )
    )
    return expand_values_to_columns(carried, options)


def build_change_feed(snapshots: DataFrame, report_runs: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between the reports of consecutive runs.

    An entry changes at most twice. The first run on its date may insert it as a carried-forward
    row. The first run after the client's opening snapshot then sets its final timestamp; if the
    date ends without a snapshot, the next run deletes it.
    """
    first_runs = report_runs.groupBy(to_local_date("started_at").alias("date")).agg(
        F.min("started_at").alias("first_start")
    )
    first_start = col("first_start")
    finalized_at = coalesce("opened_at", utc_midnight(date_add("date", 1)))
    carried_ts = when(first_start < finalized_at, col("stand_in"))
    null_ts = lit(None).cast("timestamp")
    transitions = array(
        _change_struct(first_start, null_ts, carried_ts),
        _change_struct(finalized_at, carried_ts, col("opened_at")),
    )
    old_ts = col("old_ingested_at")
    new_ts = col("new_ingested_at")
    changes = (
        _build_report_entries(snapshots)
        .join(first_runs, "date", "left")
        .select("client", "date", inline(transitions))
        .filter(old_ts.isNotNull() | new_ts.isNotNull())
    )
    change_type = (
        when(old_ts.isNull(), "insert")
        .when(new_ts.isNull(), "delete")
        .otherwise("update")
    )
    return join_next_run(changes, "due_at", report_runs).select(
        "run_id", "client", "date", change_type.alias("change"), old_ts, new_ts
    )


def get_backlog_as_of_runs(
    snapshots: DataFrame,
    report_runs: DataFrame,
    queues: Sequence[str],
    max_age: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Return each client's latest backlog as of each run, if it is at most ``max_age`` old.

    Only a client's last snapshot between two runs can be the latest for any run, so the others
    are dropped before the range join fans rows out to multiple runs.
    """
    with_next_run = join_next_run(
        filter_valid_snapshots(snapshots), "ingested_at", report_runs
    )
    candidates = last_snapshots(
        with_next_run.drop("date", "started_at"), ("client", "run_id")
    )
    backlogs = with_backlog(candidates.drop("run_id"), queues)
    return (
        join_runs_within(backlogs, "ingested_at", report_runs, max_age)
        .groupBy("run_id", "client")
        .agg(
            F.max("ingested_at").alias("ingested_at"),
            max_by("backlog", "ingested_at").alias("backlog"),
            F.min(seconds_between("ingested_at", "started_at")).alias("age_seconds"),
        )
    )


def _build_report_entries(snapshots: DataFrame) -> DataFrame:
    """Return every (client, date) pair that can appear in a report, with its candidate timestamps.

    ``opened_at`` is the date's first timestamp and ``stand_in`` is the previous day's last.
    """
    following_date = date_add("date", 1)
    next_day_entry = struct(
        following_date.alias("date"),
        when(col("next_date") == following_date, col("next_opened_at")).alias(
            "opened_at"
        ),
        col("closed_at").alias("stand_in"),
    )
    same_day_entry = struct(
        "date", "opened_at", lit(None).cast("timestamp").alias("stand_in")
    )
    has_previous_day = datediff("date", "previous_date") == 1
    entries = when(has_previous_day, array(next_day_entry)).otherwise(
        array(same_day_entry, next_day_entry)
    )
    client_days = with_adjacent_days(
        get_daily_open_close(filter_valid_snapshots(snapshots))
    )
    return client_days.select("client", inline(entries))


def _change_struct(due_at: Column, old_ts: Column, new_ts: Column) -> Column:
    return struct(
        due_at.alias("due_at"),
        old_ts.alias("old_ingested_at"),
        new_ts.alias("new_ingested_at"),
    )
