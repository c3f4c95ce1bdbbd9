"""Skew-resistant window operations over each key's rows in time order.

A plain window would send the full history of a skewed key, such as a placeholder name, to one task.
These operators bucket time into slices of at most an hour and work in two passes. The first runs
within each slice of a key and resolves all but the slice's boundary rows. The second groups only
the boundary rows together. A task thus processes either one slice of a key or a few rows per slice,
and the result equals that of a plain window.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    floor,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
    unix_seconds,
    when,
)

from tallyhouse.functions.instants import SECONDS_PER_DAY, SECONDS_PER_HOUR

_SLICE = "_slice"
_EDGE = "_edge"
_STRETCH = "_stretch"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Slices up to this size are not worth processing separately in the first pass of `find_state_runs`.
_SPARSE_SLICE_ROWS = 8


def with_nearest_non_null(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    series: Mapping[str, Column],
    later: bool = False,
    sliced: bool = True,
) -> DataFrame:
    """Add each series' nearest earlier (or ``later``) non-null value.

    ``time_col`` must be unique within a key. The result is null in rows where the series itself is
    null. A slice's boundary rows are the first row of each series, which needs a value from another
    slice, and its last row, which holds the latest value of every series. Keys known to have few
    rows need not be ``sliced``, as in ``find_state_runs``.
    """
    partition_cols = [*key_cols, _SLICE] if sliced else key_cols
    window = Window.partitionBy(*partition_cols).orderBy(
        desc(time_col) if later else asc(time_col)
    )
    preceding_window = window.rowsBetween(*_PRECEDING_FRAME)
    nearest_exprs = {
        name: last(value, True).over(preceding_window) for name, value in series.items()
    }
    if not sliced:
        masked_exprs = {
            name: when(value.isNotNull(), col(name)) for name, value in series.items()
        }
        return df.withColumns(nearest_exprs).withColumns(masked_exprs)
    is_last = lead(time_col).over(window).isNull()
    is_first_exprs = (
        value.isNotNull() & isnull(name) for name, value in series.items()
    )
    within_slices = (
        _with_time_slice(df, time_col)
        .withColumns({**nearest_exprs, _EDGE: is_last})
        .withColumn(_EDGE, reduce(operator.or_, is_first_exprs, col(_EDGE)))
    )
    cross_slice_exprs = {
        name: when(
            value.isNotNull(),
            coalesce(name, last(coalesce(value, name), True).over(preceding_window)),
        )
        for name, value in series.items()
    }
    return (
        _group_boundary_rows(within_slices).withColumns(cross_slice_exprs).drop(_SLICE)
    )


def with_rolling_aggregate(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    output_col: str,
    agg_expr: Column,
    window_size: int,
) -> DataFrame:
    """Add ``agg_expr`` over the preceding ``window_size`` rows. ``time_col`` must be unique."""
    window = Window.partitionBy(*key_cols, _SLICE).orderBy(time_col)
    rolling_agg = agg_expr.over(window.rowsBetween(-window_size, -1))
    near_start = lag(time_col, window_size).over(window).isNull()
    near_end = lead(time_col, window_size).over(window).isNull()
    within_slices = _with_time_slice(df, time_col).withColumns(
        {
            output_col: rolling_agg,
            "_near_start": near_start,
            _EDGE: near_start | near_end,
        }
    )
    final_agg = when(col("_near_start"), rolling_agg).otherwise(col(output_col))
    return (
        _group_boundary_rows(within_slices)
        .withColumn(output_col, final_agg)
        .drop(_SLICE, "_near_start")
    )


def with_row_number_per_key(
    df: DataFrame, key_cols: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. ``time_col`` must be unique within a key.

    The first row of each slice gets the row count of all earlier slices, and a third pass
    propagates that offset to the rest of the slice.
    """
    window = Window.partitionBy(*key_cols, _SLICE).orderBy(time_col)
    slice_row_number = F.row_number().over(window)
    slice_size = count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME))
    within_slices = _with_time_slice(df, time_col).withColumns(
        {"_size": slice_size, _EDGE: slice_row_number == 1}
    )
    offset = coalesce(
        F.sum("_size").over(window.rowsBetween(*_PRECEDING_FRAME)), lit(0)
    )
    with_offsets = (
        _group_boundary_rows(within_slices)
        .withColumn("_earlier", offset)
        .drop(_SLICE, "_size")
    )
    row_number = first("_earlier").over(window) + slice_row_number
    return (
        _with_time_slice(with_offsets, time_col)
        .withColumn(output_col, row_number)
        .drop(_SLICE, "_earlier")
    )


def find_state_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    state_col: str,
    tiebreak: str | None = None,
    peak: str | None = None,
    sliced: bool = True,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null ``state_col``.

    Each row has the key, the state, the timestamps of the run's first and last rows (``first_at``,
    ``last_at``) and of the row after it (``next_at``, null for the last run), and its ``length``.
    ``tiebreak`` orders rows with equal timestamps and is returned for the run's first row. The
    ``peak`` column is returned as its maximum over the run. Keys known to have few rows need not be
    ``sliced``: they take one pass, and no shuffle if the input is already partitioned by key.
    """

    def merge_runs(runs: DataFrame) -> DataFrame:
        slice_cols = [name for name in (_SLICE, _STRETCH) if name in runs.columns]
        return _merge_partial_runs(
            runs, [*key_cols, *slice_cols], state_col, tiebreak, peak
        )

    single_row_runs = df.withColumns(
        {
            "first_at": col(time_col),
            "last_at": col(time_col),
            "next_at": lit(None).cast("timestamp"),
            "length": lit(1),
        }
    )
    if not sliced:
        return _merge_partial_runs(
            single_row_runs, key_cols, state_col, tiebreak, peak
        ).drop("_skipped")
    is_boundary = (col("_skipped") == 0) | col("next_at").isNull()
    partial_runs = (
        merge_runs(_with_time_slice(single_row_runs, time_col))
        .withColumn(_EDGE, is_boundary)
        .drop(_STRETCH, "_skipped")
    )
    return merge_runs(_group_boundary_rows(partial_runs)).drop(_SLICE, "_skipped")


def mark_dense_slices(
    df: DataFrame, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Pre-partition rows for ``find_state_runs`` before they are exploded to a finer key.

    This does the first pass's shuffle on fewer rows and keeps only dense slices separate. A key's
    sparse slices are grouped together with the last timestamp of each dense slice, which starts a
    new *stretch* of consecutive rows. The first pass then processes a whole stretch at a time.
    """
    window = Window.partitionBy(*key_cols, _SLICE)
    is_dense = count("*").over(window) > _SPARSE_SLICE_ROWS
    is_last = col(time_col) == F.max(time_col).over(window)
    flags = {"_begins": is_dense & is_last, _EDGE: ~is_dense | is_last}
    flagged = _with_time_slice(df, time_col).withColumns(flags)
    # Without an explicit count, Spark would coalesce partitions based on their pre-explode size.
    repartitioned = _group_boundary_rows(flagged).repartition(
        _get_shuffle_partitions(df), *key_cols, _SLICE
    )
    stretch_id = count_if("_begins").over(window.orderBy(time_col))
    return repartitioned.withColumn(_STRETCH, stretch_id).drop("_begins")


def lag_within_slice(value_col: str, key_cols: Sequence[str], time_col: str) -> Column:
    """Return the previous row's value within the same stretch. Requires ``mark_dense_slices``."""
    window = Window.partitionBy(*key_cols, _SLICE).orderBy(time_col)
    return when(
        lag(_STRETCH).over(window) == col(_STRETCH), lag(value_col).over(window)
    )


def _merge_partial_runs(
    partial_runs: DataFrame,
    group_cols: Sequence[str],
    state_col: str,
    tiebreak: str | None,
    peak: str | None,
) -> DataFrame:
    """Merge each partial run whose ``next_at`` is null with the next one if their states match.

    Cumulative window functions propagate a run's attributes to its last partial run. A groupBy would
    need a hash table with nearly one entry per row, which can starve the upstream window of memory.
    ``_skipped`` is the number of rows in the group before the run.
    """
    order_cols = ["first_at", tiebreak] if tiebreak else ["first_at"]
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    continues_run = lag("next_at").over(window).isNull() & (
        lag(state_col).over(window) == col(state_col)
    )
    next_state_differs = lead(state_col).over(window) != col(state_col)
    flagged = partial_runs.withColumns(
        {
            "_starts": ~continues_run.eqNullSafe(True),
            "_ends": col("next_at").isNotNull() | ~next_state_differs.eqNullSafe(False),
            "_counted": F.sum("length").over(cumulative_window),
            "next_at": coalesce("next_at", lead("first_at").over(window)),
        }
    )

    def get_run_start_value(value: Column) -> Column:
        return last(when(col("_starts"), value), ignorenulls=True).over(
            cumulative_window
        )

    forward_filled = flagged.withColumns(
        {
            "_skipped": get_run_start_value(col("_counted") - col("length")),
            **{f"_start_{name}": get_run_start_value(col(name)) for name in order_cols},
        }
    )
    if peak:
        forward_filled = forward_filled.withColumn(
            peak, F.max(struct("_skipped", peak)).over(cumulative_window)[peak]
        )
    return forward_filled.filter("_ends").select(
        *group_cols,
        state_col,
        *(col(f"_start_{name}").alias(name) for name in order_cols),
        "last_at",
        "next_at",
        (col("_counted") - col("_skipped")).alias("length"),
        *([peak] if peak else []),
        "_skipped",
    )


def _with_time_slice(df: DataFrame, time_col: str) -> DataFrame:
    """Add 1-60 minute time slices, sized so a month of one key can fill every shuffle partition."""
    if _SLICE in df.columns:
        return df
    slice_seconds = min(
        max(30 * SECONDS_PER_DAY // _get_shuffle_partitions(df), 60), SECONDS_PER_HOUR
    )
    return df.withColumn(_SLICE, floor(unix_seconds(time_col) / slice_seconds))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _group_boundary_rows(df: DataFrame) -> DataFrame:
    """Set the slice to null on boundary rows, so that they share one window partition per key."""
    return df.withColumn(_SLICE, when(~col(_EDGE), col(_SLICE))).drop(_EDGE)
