"""Streaming jobs over service responses: ingestion, polling health and delivery lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    timestamp_seconds,
    trunc,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.batches import batch_epoch
from tallyhouse.functions.instants import to_local_date, seconds_between
from tallyhouse.operators.responses import (
    BATCH_KEY,
    filter_accepted_responses,
    validate_responses,
)
from tallyhouse.plans.ingest import ingest
from tallyhouse.session import cached
from tallyhouse.sinks.table import Table, collect_partition_values
from tallyhouse.streaming.runner import (
    build_table_writer,
    append_to_state_table,
    upsert_into_table,
)


def stream_ingest(responses: DataFrame, lake_path: str) -> DataStreamWriter:
    """Ingest responses as they arrive. Rejected responses are skipped without failing the query."""
    return build_table_writer(responses, lake_path, "batch_date", ingest)


def poll_health(
    responses: DataFrame,
    path: str,
    window_duration: str = "3 hours",
    slide_duration: str = "1 hour",
) -> DataStreamWriter:
    """Maintain response, rejection and record counts over sliding windows of fetch time."""
    is_rejected = col("reason").isNotNull()
    # Validate before windowing, since sliding windows duplicate each row.
    validated_responses = validate_responses(responses).select(
        "fetched_at",
        is_rejected.alias("refused"),
        when(is_rejected, 0).otherwise(col("record_count")).alias("records"),
    )
    window_metrics = (
        validated_responses.groupBy(
            window("fetched_at", window_duration, slide_duration)
        )
        .agg(
            count("*").alias("responses"),
            count_if("refused").alias("rejected"),
            F.sum("records").alias("records"),
        )
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "responses",
            "rejected",
            "records",
            (col("rejected") / col("responses")).alias("failure_rate"),
            trunc(to_local_date("window.start"), "month").alias("month"),
        )
    )
    return upsert_into_table(window_metrics, path, "month", ["window_start"])


def delivery_lag(
    responses: DataFrame, arrivals: DataFrame, path: str
) -> DataStreamWriter:
    """Maintain a table of the lag between each accepted response and each delivery of its batch.

    Either side may arrive first, with unbounded delay. A stream-stream join would keep every
    delivered row in state indefinitely, so this stores one small row per response or delivery.
    """
    fetch_events = filter_accepted_responses(responses).select(
        "firm_id",
        batch_epoch("fetched_at").alias("batch_epoch"),
        "response_id",
        "fetched_at",
    )
    delivery_events = arrivals.select(
        "firm_id", batch_epoch("ingestion_ts").alias("batch_epoch"), "arrived_at"
    )
    events = (
        fetch_events.unionByName(delivery_events, allowMissingColumns=True)
        .filter(col("firm_id").isNotNull() & col("batch_epoch").isNotNull())
        .withColumn("date", to_local_date(timestamp_seconds("batch_epoch")))
    )
    return build_table_writer(events, path, "date", _match_deliveries)


def _match_deliveries(events: DataFrame, lags: Table) -> None:
    """Rejoin responses to deliveries for the batch keys in this micro-batch and upsert the lags."""
    with cached(events.groupBy(*events.columns).count()) as new_events:
        event_history = append_to_state_table(new_events, lags, "_events").read(
            collect_partition_values(new_events, "date")
        )
        affected_events = event_history.join(new_events, list(BATCH_KEY), "left_semi")
        fetch_events = affected_events.filter(col("response_id").isNotNull()).drop(
            "arrived_at"
        )
        delivery_events = (
            affected_events.filter(col("arrived_at").isNotNull())
            .groupBy(*BATCH_KEY, "arrived_at")
            .agg(F.sum("count").alias("delivered_rows"))
        )
        lag = seconds_between("fetched_at", "arrived_at").alias("lag_seconds")
        matches = fetch_events.join(delivery_events, list(BATCH_KEY)).select(
            "response_id", "arrived_at", "firm_id", "delivered_rows", lag, "date"
        )
        lags.upsert(matches, ["response_id", "arrived_at"])
