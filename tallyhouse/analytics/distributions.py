"""Counter quantiles and correlations across all clients."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, percentile_approx, sqrt, when

from tallyhouse.functions.counts import log1p_count
from tallyhouse.functions.instants import week_start
from tallyhouse.operators.counters import source_names, unnest_counters, value_columns
from tallyhouse.operators.readings import get_daily_values
from tallyhouse.operators.snapshots import filter_valid_snapshots
from tallyhouse.operators.tasks import Batches, map_to_rows

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_MOMENTS_SCHEMA = (
    "a int, b int, n long, x double, y double, xx double, yy double, xy double"
)


def compute_weekly_quantiles(
    snapshots: DataFrame, sources: Sequence[str], accuracy: int = 2_000
) -> DataFrame:
    """Estimate each counter's p50, p90 and p99 over all entries per UTC week, for alert thresholds.

    Each estimate is an observed count with a rank error of at most ``entries / accuracy``.
    """
    estimates = percentile_approx("count", list(_QUANTILES.values()), accuracy)
    return (
        unnest_counters(filter_valid_snapshots(snapshots))
        .filter(col("source").isin(*sources) & col("count").isNotNull())
        .groupBy("source", week_start("date").alias("week_start"))
        .agg(
            count("*").alias("entries"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def compute_correlations(snapshots: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations between the counters' log-scaled daily values.

    Each pair uses the client-days on which both have a value. Each task reduces its rows to one set
    of moments per pair with NumPy, which avoids exploding the input into one row per pair.
    """
    sources = sorted(sources)
    log_values = get_daily_values(snapshots, sources).select(
        *(
            log1p_count(value).alias(f"_{index}")
            for index, value in enumerate(value_columns(sources))
        )
    )
    n = col("n")
    pair_window = Window.partitionBy("a", "b")
    mean_offsets = {
        f"d{axis}": col(axis)
        - F.sum(n * col(axis)).over(pair_window) / F.sum(n).over(pair_window)
        for axis in "xy"
    }

    def merge_moments(left: str, right: str) -> Column:
        """Sum the centred products over all tasks, adding within-task and between-task terms."""
        return F.sum(col(left + right) + n * col(f"d{left}") * col(f"d{right}"))

    def has_variance(axis: str) -> Column:
        return (F.max(axis + axis) > 0) | (F.min(axis) < F.max(axis))

    pearson = merge_moments("x", "y") / sqrt(
        merge_moments("x", "x") * merge_moments("y", "y")
    )
    correlation = when(has_variance("x") & has_variance("y"), pearson)
    names = source_names(sources)
    return (
        map_to_rows(log_values, _compute_pairwise_moments, _MOMENTS_SCHEMA)
        .withColumns(mean_offsets)
        .groupBy(get(names, "a").alias("source_a"), get(names, "b").alias("source_b"))
        .agg(F.sum(n).alias("pairs"), correlation.alias("correlation"))
    )


def _compute_pairwise_moments(batches: Batches) -> Iterator[tuple]:
    """Yield each column pair's count of complete rows, means, and sums of centred products.

    Values are shifted by the pair's first row, so a constant column has exactly zero variance.
    """
    shifts = {}
    sums = defaultdict(lambda: np.zeros(6))
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        valid_masks = [~np.isnan(column) for column in columns]
        for a, b in combinations(range(len(columns)), 2):
            pair_mask = valid_masks[a] & valid_masks[b]
            if pair_mask.any():
                x = columns[a][pair_mask]
                y = columns[b][pair_mask]
                x0, y0 = shifts.setdefault((a, b), (x[0], y[0]))
                x, y = x - x0, y - y0
                sums[a, b] += [len(x), *map(np.sum, (x, y, x * x, y * y, x * y))]
    for (a, b), (n, x, y, xx, yy, xy) in sums.items():
        x0, y0 = shifts[a, b]
        yield a, b, int(
            n
        ), x0 + x / n, y0 + y / n, xx - x * x / n, yy - y * y / n, xy - x * y / n
