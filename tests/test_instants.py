"""Tests for dates, batch keys and timestamp formatting at midnight and across DST transitions."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tallyhouse.functions.batches import (
    batch_date,
    batch_epoch,
    batch_key,
    in_batch_dates,
)
from tallyhouse.functions.instants import (
    LAKE_ZONE,
    to_local_date,
    seconds_between,
    week_start,
)
from tallyhouse.functions.text import format_timestamp, format_iso_timestamp
from tests.checks import collect_tuples
from tests.rows import utc_ts


def evaluate_at_timestamp(spark, ts, *columns):
    ts_col = lit(ts).cast("timestamp").alias("t")
    return collect_tuples(spark.range(1).select(ts_col).select(*columns))[0]


@pytest.mark.parametrize(
    ("stamp", "folder", "epoch", "madrid"),
    [
        (
            "03-30 22:59:59.999999",
            "20240330",
            1711839599,
            "2024-03-30T23:59:59.999999+01:00",
        ),
        ("03-30 23:00", "20240331", 1711839600, "2024-03-31T00:00:00+01:00"),
        ("03-31 21:59:59", "20240331", 1711922399, "2024-03-31T23:59:59+02:00"),
        ("03-31 22:00", "20240401", 1711922400, "2024-04-01T00:00:00+02:00"),
        ("10-27 00:30", "20241027", 1729989000, "2024-10-27T02:30:00+02:00"),
        (
            "10-27 01:30:00.25",
            "20241027",
            1729992600,
            "2024-10-27T02:30:00.250000+01:00",
        ),
        ("10-27 22:30", "20241027", 1730068200, "2024-10-27T23:30:00+01:00"),
    ],
)
def test_batches_are_partitioned_by_madrid_date(spark, stamp, folder, epoch, madrid):
    actual = evaluate_at_timestamp(
        spark,
        utc_ts(stamp),
        to_local_date("t"),
        batch_epoch("t"),
        format_iso_timestamp(col("t"), LAKE_ZONE),
        batch_key("status", lit(7), "t"),
        in_batch_dates("t", [folder]),
    )
    assert actual == (
        utc_ts(stamp).date(),
        epoch,
        madrid,
        f"status/7/{folder}/{epoch}_0.parquet",
        True,
    )


def test_pre_epoch_timestamps_are_floored(spark):
    ts = utc_ts("12-31 23:59:59.5").replace(year=1969)
    since_epoch = seconds_between(timestamp_seconds(lit(0)), "t")
    actual = evaluate_at_timestamp(
        spark,
        ts,
        to_local_date("t"),
        week_start(to_local_date("t")),
        batch_epoch("t"),
        since_epoch,
    )
    assert actual == (date(1969, 12, 31), date(1969, 12, 29), -1, -1)


def test_null_timestamp_maps_to_unstamped_partition(spark):
    actual = evaluate_at_timestamp(
        spark,
        None,
        batch_date("t"),
        format_timestamp(col("t")),
        in_batch_dates("t", ["unstamped"]),
    )
    assert actual == ("unstamped", None, True)
