"""Write streams to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sinks.table import Table

_PROGRESS_KEY = "micro_batch"

MicroBatchHandler = Callable[[DataFrame, Table], None]


def build_table_writer(
    stream_df: DataFrame, path: str, partition_by: str, handler: MicroBatchHandler
) -> DataStreamWriter:
    """Build a writer whose ``handler`` commits one change per micro-batch to the table at ``path``.

    Spark replays any micro-batch it has not recorded as complete. The batch ID is committed with
    the data, so replays are detected. The checkpoint is stored in the table directory to prevent a
    mismatch. Spark reads every column of ``stream_df``, regardless of which ones ``handler`` uses.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = Table(stream_df.sparkSession, path, partition_by)
        if _mark_batch_if_new(table, batch_id):
            handler(batch_df, table)
        else:
            # A replayed batch must still be evaluated to advance Spark's state store.
            batch_df.write.format("noop").mode("append").save()

    checkpoint = f"{path}/_checkpoint"
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def upsert_into_table(
    aggregates: DataFrame, path: str, partition_by: str, key: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregation."""
    writer = build_table_writer(
        aggregates, path, partition_by, lambda df, table: table.upsert(df, key)
    )
    return writer.outputMode("update")


def append_to_state_table(df: DataFrame, parent_table: Table, name: str) -> Table:
    """Idempotently append ``df`` to a ``date``-partitioned state table under ``parent_table``.

    Must be called from a micro-batch handler.
    """
    state_table = Table(
        parent_table.spark, f"{parent_table.path}/{name}", partition_by="date"
    )
    if _mark_batch_if_new(state_table, parent_table.notes[_PROGRESS_KEY]):
        state_table.update(df)
    return state_table


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all input that has arrived since the last run, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _mark_batch_if_new(table: Table, batch_id: int) -> bool:
    """Record ``batch_id`` for the table's next commit. Return False if it is already committed."""
    if table.notes.get(_PROGRESS_KEY, -1) >= batch_id:
        return False
    table.notes[_PROGRESS_KEY] = batch_id
    return True
