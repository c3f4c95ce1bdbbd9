"""Client activity metrics: reporting gaps, churn, cohort retention and active client counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.functions.instants import ONE_DAY, start_of_day, week_start
from tallyhouse.operators.snapshots import (
    get_daily_open_close,
    filter_valid_snapshots,
    with_adjacent_days,
)

# HyperLogLog sketches of 2**14 registers take 16 KiB and have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def find_reporting_gaps(snapshots: DataFrame, today: date) -> DataFrame:
    """Find each run of days without a snapshot, from a client's first day through ``today``."""
    snapshots_to_date = snapshots.filter(
        col("ingestion_ts") < start_of_day(today + ONE_DAY)
    )
    gap_end = coalesce(date_sub("next_date", 1), lit(today))
    gaps = with_adjacent_days(
        get_daily_open_close(filter_valid_snapshots(snapshots_to_date))
    ).select(
        "client",
        date_add("date", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        datediff(gap_end, "date").alias("missing_days"),
        col("next_date").isNull().alias("still_missing"),
    )
    return gaps.filter(col("missing_days") > 0)


def compute_daily_client_churn(snapshots: DataFrame) -> DataFrame:
    """Count active, new, returned and dropped clients for every day in the data's date range."""
    valid_snapshots = filter_valid_snapshots(snapshots)
    days_since_seen = datediff("date", "previous_date")
    activity_event = (
        when(days_since_seen.isNull(), "new")
        .when(days_since_seen > 1, "returned")
        .otherwise("stayed")
    )
    churn_event = when(~datediff("next_date", "date").eqNullSafe(1), "dropped")
    event_type = col("move")
    counts = (
        with_adjacent_days(get_daily_open_close(valid_snapshots))
        .select(
            "date",
            posexplode(array(activity_event, churn_event)).alias("days_later", "move"),
        )
        .groupBy(date_add("date", "days_later").alias("date"))
        .agg(
            count_if(event_type != "dropped").alias("active_clients"),
            count_if(event_type == "new").alias("new_clients"),
            count_if(event_type == "returned").alias("returned_clients"),
            count_if(event_type == "dropped").alias("dropped_clients"),
        )
    )
    date_spine = valid_snapshots.select(
        explode(sequence(F.min("date"), F.max("date"))).alias("date")
    )
    return date_spine.join(counts, "date", "left").fillna(0)


def compute_cohort_retention(snapshots: DataFrame) -> DataFrame:
    """Compute the fraction of each weekly cohort of new clients active in each later week."""
    client_weeks = (
        filter_valid_snapshots(snapshots)
        .select("client", week_start("date").alias("week"))
        .distinct()
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    retained = (
        client_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("client"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("retained"))
    )
    cohort_size = F.max("retained").over(Window.partitionBy("cohort_week"))
    retention = (col("retained") / col("cohort_size")).alias("retention")
    return retained.withColumn("cohort_size", cohort_size).select(
        "cohort_week", "weeks_later", "cohort_size", "retained", retention
    )


def build_daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Return one row per UTC day with a ``snapshots`` count and an HLL sketch of ``clients``."""
    # Hash the names first, since the sketch ignores empty strings.
    client_sketch = hll_sketch_agg(xxhash64("client"), _SKETCH_BITS).alias("clients")
    return (
        filter_valid_snapshots(snapshots)
        .groupBy("date")
        .agg(count("*").alias("snapshots"), client_sketch)
    )


def estimate_active_clients(
    sketches: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Merge daily sketches to estimate distinct clients over trailing windows of ``spans`` days."""
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < span, col("clients"))))
        for span in spans
    ]
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(spans) - 1))))
        .groupBy(date_add("date", age).alias("date"))
        .agg(
            F.max(when(age == 0, col("snapshots"))).alias("snapshots"),
            *(
                estimate.alias(f"clients_{span}d")
                for span, estimate in zip(spans, estimates)
            ),
        )
        .filter(col("snapshots").isNotNull())
    )
