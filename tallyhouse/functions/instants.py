"""Timestamp and date helpers."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

UTC = "UTC"

# Time zone of the lake's date partitions.
LAKE_ZONE = "Europe/Madrid"

ONE_DAY = timedelta(days=1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def today_in(zone: str) -> date:
    return datetime.now(ZoneInfo(zone)).date()


def to_local_date(ts: Column | str, zone: str = UTC) -> Column:
    """Convert a timestamp to its calendar date in ``zone``."""
    local_ts = ts if zone == UTC else from_utc_timestamp(ts, zone)
    return date_from_unix_date(
        floor(unix_seconds(local_ts) / SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at which ``day`` starts in UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def start_of_day(day: date, zone: str = UTC) -> Column:
    """Return the start of ``day`` in ``zone`` as a literal, allowing Parquet predicate pushdown."""
    return lit(datetime.combine(day, time.min, ZoneInfo(zone)))


def is_on_days(ts_col: str, days: Collection[date], zone: str = UTC) -> Column:
    """Check whether a timestamp falls on one of ``days``. The range bounds can be pushed down."""
    if not days:
        return lit(False)
    return (
        (col(ts_col) >= start_of_day(min(days), zone))
        & (col(ts_col) < start_of_day(max(days) + ONE_DAY, zone))
        & to_local_date(ts_col, zone).isin(sorted(days))
    )


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(ts) + duration // timedelta(microseconds=1))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, rounded down."""
    return floor((unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND)
