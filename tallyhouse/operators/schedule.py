"""Join timestamped rows to subsequent report runs.

Both joins use the UTC day as the join key and then filter on timestamps, so Spark can use a hash
join and each row is compared with at most a few days of runs.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, sequence

from tallyhouse.functions.instants import to_local_date, add_duration
from tallyhouse.operators.timelines import with_nearest_non_null


def join_next_run(df: DataFrame, time_col: str, report_runs: DataFrame) -> DataFrame:
    """Add ``run_id`` and ``started_at`` of the first run that starts at or after ``time_col``.

    Ties on start time are broken by the lowest run id. Rows after the last run are dropped.
    """
    run_starts = report_runs.groupBy("started_at").agg(F.min("run_id").alias("run_id"))
    intervals = with_nearest_non_null(
        run_starts, (), "started_at", {"_after": col("started_at")}
    )
    days = sequence(
        to_local_date(coalesce("_after", "started_at")), to_local_date("started_at")
    )
    first_day = report_runs.agg(to_local_date(F.min("started_at"))).scalar()
    in_interval = (col(time_col) <= col("started_at")) & (
        col("_after").isNull() | (col(time_col) > col("_after"))
    )
    return (
        df.withColumn("_day", greatest(to_local_date(time_col), first_day))
        .join(intervals.withColumn("_day", explode(days)), "_day")
        .filter(in_interval)
        .drop("_day", "_after")
    )


def join_runs_within(
    df: DataFrame, time_col: str, report_runs: DataFrame, duration: timedelta
) -> DataFrame:
    """Join each row to every run starting between ``time_col`` and ``duration`` later, inclusive."""
    lower_bound = add_duration("started_at", -duration)
    days = explode(
        sequence(to_local_date(lower_bound), to_local_date("started_at"))
    ).alias("_day")
    return (
        df.withColumn("_day", to_local_date(time_col))
        .join(report_runs.select("run_id", "started_at", days), "_day")
        .filter(col(time_col).between(lower_bound, col("started_at")))
        .drop("_day")
    )
