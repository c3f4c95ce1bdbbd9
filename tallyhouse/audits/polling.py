"""Audits of polling health, response payload fields and snapshot history completeness."""

import json
from collections import Counter
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    lead,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyhouse.functions.batches import batch_epoch
from tallyhouse.functions.instants import to_local_date, is_on_days, start_of_day
from tallyhouse.operators.responses import (
    BATCH_KEY,
    filter_accepted_responses,
    validate_responses,
    get_latest_batches,
)
from tallyhouse.operators.tasks import Batches, map_to_rows
from tallyhouse.operators.timelines import find_state_runs, with_rolling_aggregate
from tallyhouse.sinks.table import collect_partition_values

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def find_outages(responses: DataFrame, min_failures: int = 2) -> DataFrame:
    """Return each run of consecutive rejected responses per firm, with its recovery time."""
    validated = validate_responses(responses).select(
        "firm_id",
        "fetched_at",
        "response_id",
        col("reason").isNotNull().alias("failed"),
    )
    runs = find_state_runs(
        validated, ["firm_id"], "fetched_at", "failed", tiebreak="response_id"
    )
    return runs.filter(col("failed") & (col("length") >= min_failures)).select(
        "firm_id",
        col("response_id").alias("first_response_id"),
        col("first_at").alias("started_at"),
        col("last_at").alias("last_failed_at"),
        col("next_at").alias("recovered_at"),
        col("length").alias("failures"),
    )


def find_undersized_batches(
    snapshots: DataFrame, lookback: int = 5, below: float = 0.5
) -> DataFrame:
    """Return polls with fewer partnerships than ``below`` times the firm's recent peak.

    The peak is the maximum over the previous ``lookback`` polls.
    """
    batch_sizes = (
        snapshots.filter(col("firm_id").isNotNull() & col("ingestion_ts").isNotNull())
        .groupBy("firm_id", "ingestion_ts")
        .agg(count_distinct("partnership_id").alias("partnerships"))
    )
    with_peaks = with_rolling_aggregate(
        batch_sizes,
        ["firm_id"],
        "ingestion_ts",
        "recent_peak",
        F.max("partnerships"),
        lookback,
    )
    return with_peaks.filter(col("partnerships") < below * col("recent_peak"))


def find_missed_polls(snapshots: DataFrame, today: date) -> DataFrame:
    """Return the days before ``today`` on which a firm has fewer batches than its daily median.

    This detects a poller that never ran, and so left no rejected responses.
    """
    daily_polls = (
        snapshots.filter(
            col("firm_id").isNotNull() & (col("ingestion_ts") < start_of_day(today))
        )
        .groupBy("firm_id", to_local_date("ingestion_ts").alias("date"))
        .agg(count_distinct(batch_epoch("ingestion_ts")).alias("polls"))
    )
    by_firm = Window.partitionBy("firm_id")
    median = (
        expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY polls)")
        .over(by_firm)
        .cast("long")
    )
    next_date = coalesce(lead("date").over(by_firm.orderBy("date")), lit(today))
    return (
        daily_polls.withColumns(
            {"usual_polls": median, "days": datediff(next_date, "date")}
        )
        .withColumn("days_later", explode(sequence(lit(0), col("days") - 1)))
        .select(
            "firm_id",
            date_add("date", "days_later").alias("date"),
            when(col("days_later") == 0, col("polls")).otherwise(0).alias("polls"),
            "usual_polls",
        )
        .filter(col("polls") < col("usual_polls"))
    )


def reconcile_batches(
    responses: DataFrame, snapshots: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Return expected, stored and incoming row counts and a ``verdict`` per accepted batch.

    The history is read only for the days covered by the responses.
    """
    date_filter = is_on_days(
        "ingestion_ts", collect_partition_values(responses, to_local_date("fetched_at"))
    )

    def count_rows_per_batch(df: DataFrame, count_col: str) -> DataFrame:
        epoch = batch_epoch("ingestion_ts").alias("batch_epoch")
        return (
            df.filter(date_filter)
            .groupBy("firm_id", epoch)
            .agg(F.count("*").alias(count_col))
        )

    expected = col("expected_rows")
    stored = col("stored_rows")
    verdict = (
        when((stored == 0) & (col("incoming_rows") == 0), "lost")
        .when(stored == 0, "waiting")
        .when(stored < expected, "short")
        .when(stored > expected, "excess")
        .otherwise("complete")
    )
    return (
        get_latest_batches(responses)
        .select(*BATCH_KEY, col("record_count").alias("expected_rows"))
        .join(count_rows_per_batch(snapshots, "stored_rows"), list(BATCH_KEY), "left")
        .join(count_rows_per_batch(arrivals, "incoming_rows"), list(BATCH_KEY), "left")
        .fillna(0, ["stored_rows", "incoming_rows"])
        .withColumn("verdict", verdict)
    )


def build_field_inventory(responses: DataFrame) -> DataFrame:
    """Profile the accepted records by field path and JSON type: counts, first and last seen.

    No Spark function traverses arbitrarily nested records, so each task counts the fields of its
    own responses in Python and Spark aggregates the partial counts.
    """
    field_counts = map_to_rows(
        filter_accepted_responses(responses).select(
            unix_micros("fetched_at").alias("micros"), "body"
        ),
        _count_fields,
        "micros long, field string, json_type string, occurrences long",
    )
    return field_counts.groupBy("field", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("responses"),
        timestamp_micros(F.min("micros")).alias("first_seen"),
        timestamp_micros(F.max("micros")).alias("last_seen"),
    )


def _count_fields(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for micros, body in zip(batch["micros"].to_pylist(), batch["body"]):
            for (path, json_type), count in Counter(
                _iter_typed_paths(body.as_py())
            ).items():
                # A JSON key can contain an unpaired surrogate, which UTF-8 cannot encode.
                yield micros, path.encode(errors="replace"), json_type, count


def _iter_typed_paths(body: str) -> Iterator[tuple[str, str]]:
    records = [
        record
        for record in json.loads(body)["partnerships"]
        if isinstance(record, dict)
    ]
    stack = [item for record in records for item in record.items()]
    while stack:
        path, value = stack.pop()
        json_type = _JSON_TYPES[type(value)]
        yield path, json_type
        if json_type == "object":
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif json_type == "array":
            stack += [(f"{path}[]", child) for child in value]
