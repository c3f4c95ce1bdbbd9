"""The daily counters report and its variants."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.drift import make_name_suffix
from tallyhouse.functions.batches import filter_snapshots_by_days
from tallyhouse.functions.instants import ONE_DAY, UTC, today_in
from tallyhouse.operators.counters import (
    normalize_counters,
    spread_values,
    unnest_counters,
    with_values,
)
from tallyhouse.operators.snapshots import (
    CLIENT_KEY,
    carry_forward_snapshots,
    get_daily_open_close,
    first_snapshots,
    last_snapshots,
    select_report_snapshots,
    filter_valid_snapshots,
    with_adjacent_days,
)
from tallyhouse.schemas import REPORT_SOURCES
from tallyhouse.sources.catalog import MAX_LISTED_SOURCES

REPORT_ORDER = ("date", "client")

_FIXED_COLUMNS = ("client", "ingested_at", "date")


@dataclass(frozen=True)
class ReportOptions:
    """Options for building a report.

    ``today`` is the date that gaps are filled up to; it defaults to the date at construction.
    ``zone`` is the time zone for day boundaries. ``sources`` are the counters to output as columns.
    ``null_to_zero`` reports counters missing from a snapshot as 0.
    """

    today: date | None = None
    zone: str = UTC
    sources: Sequence[str] = REPORT_SOURCES
    null_to_zero: bool = False

    def __post_init__(self) -> None:
        current_date = today_in(self.zone)
        object.__setattr__(self, "today", self.today or current_date)

    @property
    def layout(self) -> dict[str, object]:
        """The options that must not change between updates of a stored report."""
        return {
            "zone": self.zone,
            "sources": list(self.sources),
            "null_to_zero": self.null_to_zero,
        }


def daily_report(
    snapshots: DataFrame, options: ReportOptions, key: Sequence[str] = CLIENT_KEY
) -> DataFrame:
    """Return each client's daily opening counters, forward-filling today's gaps from yesterday.

    A client seen yesterday but not yet today gets a row dated today with yesterday's closing
    snapshot, including its timestamp. Older gaps are not filled. ``key`` lists the columns that
    identify a client. The result is unordered; sort by ``REPORT_ORDER`` for display.
    """
    valid = filter_valid_snapshots(snapshots, key, options.zone)
    return with_counter_columns(
        select_report_snapshots(valid, options.today, key), options
    )


def build_carried_rows(snapshots: DataFrame, options: ReportOptions) -> DataFrame:
    """Return only the daily report rows carried forward for missing clients. Scans two days."""
    days = [options.today - ONE_DAY, options.today]
    recent = filter_snapshots_by_days(snapshots, days, options.zone)
    carried = carry_forward_snapshots(
        filter_valid_snapshots(recent, zone=options.zone), options.today
    )
    return with_counter_columns(carried, options)


def closing_report(snapshots: DataFrame, options: ReportOptions) -> DataFrame:
    """Return each client's daily closing counters, dated the following day. Gaps are not filled."""
    closings = last_snapshots(filter_valid_snapshots(snapshots, zone=options.zone))
    return with_counter_columns(
        closings.withColumn("date", date_add("date", 1)), options
    )


def build_forward_filled_report(
    snapshots: DataFrame, options: ReportOptions, max_days: int = 7
) -> DataFrame:
    """Build the daily report, forward-filling the first ``max_days`` of every gap, up to today.

    A filled row contains the last snapshot before the gap, with its age in ``days_stale``.
    """
    client_days = get_daily_open_close(
        filter_valid_snapshots(snapshots, zone=options.zone)
    )
    for column in ("opening", "closing"):
        client_days = with_values(
            client_days, options.sources, counters=column, name=column
        )
    gap_days = datediff("next_date", "date") - 1
    days_to_today = greatest(datediff(lit(options.today), "date"), lit(0))
    days_stale = explode(
        sequence(lit(0), least(gap_days, days_to_today, lit(max_days)))
    )
    is_observed = col("days_stale") == 0
    filled = (
        with_adjacent_days(client_days)
        .withColumn("days_stale", days_stale)
        .select(
            "client",
            when(is_observed, col("opened_at"))
            .otherwise(col("closed_at"))
            .alias("ingested_at"),
            date_add("date", "days_stale").alias("date"),
            when(is_observed, col("opening")).otherwise(col("closing")).alias("values"),
            "days_stale",
        )
    )
    return expand_values_to_columns(filled, options)


def explode_opening_entries(snapshots: DataFrame, zone: str = UTC) -> DataFrame:
    """Explode each day's opening snapshot into one row per counter entry, exactly as received."""
    return unnest_counters(
        first_snapshots(filter_valid_snapshots(snapshots, zone=zone))
    )


def build_all_sources_report(snapshots: DataFrame, options: ReportOptions) -> DataFrame:
    """Build the daily report with an extra column for each unlisted source in the snapshots.

    Raises ValueError if there are more than ``MAX_LISTED_SOURCES`` unlisted sources.
    """
    unlisted = (
        snapshots.select(
            explode(normalize_counters(snapshots)["source"]).alias("source")
        )
        .filter(col("source").isNotNull() & ~col("source").isin(*options.sources))
        .distinct()
        .take(MAX_LISTED_SOURCES + 1)
    )
    if len(unlisted) > MAX_LISTED_SOURCES:
        raise ValueError(
            f"The snapshots hold more than {MAX_LISTED_SOURCES} unlisted sources."
        )
    sources = [*options.sources, *sorted(row.source for row in unlisted)]
    return daily_report(snapshots, replace(options, sources=sources))


def with_counter_columns(snapshots: DataFrame, options: ReportOptions) -> DataFrame:
    """Replace ``counters`` with one column per source."""
    return expand_values_to_columns(with_values(snapshots, options.sources), options)


def expand_values_to_columns(df: DataFrame, options: ReportOptions) -> DataFrame:
    """Replace ``values`` with one column per source."""
    column_names = [source_column_name(source) for source in options.sources]
    return spread_values(df, column_names, options.null_to_zero)


def source_column_name(source: str) -> str:
    """Return the report column name for a source.

    Plain lowercase names are used as is, unless reserved. Other names are sanitized and given a
    suffix that is stable across runs, so names differing only in case or punctuation don't collide.
    """
    sanitized = re.sub(r"\W+", "_", source.lower()).strip("_") or "unnamed"
    if sanitized == source and source not in _FIXED_COLUMNS:
        return source
    return f"{sanitized}_{make_name_suffix(source)}"
