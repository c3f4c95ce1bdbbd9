"""Compact a folder's small files into a few large ones, partitioned by Madrid date."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import staged
from tallyhouse.sinks.outputs import join_parquet, replace_file, replace_folder
from tallyhouse.sources.folders import FolderContents, read_folder
from tallyhouse.storage import Storage

RECEIPT_SCHEMA = (
    "folder string, files_read bigint, records_processed bigint, file_path string"
)
SINGLE_FILE = "single.parquet"

# Manifest of the inputs that each partition of a compacted table was built from.
_INPUTS_FILE = "_inputs.json"
# Spark would coalesce an input this small into one task, which would write all dates serially.
_SMALL_INPUT_ROWS = 1_000_000


@dataclass(frozen=True)
class CompactionReceipt:
    """``file_path`` is the output's key in the bucket, or None if there was nothing to publish."""

    folder: str
    files_read: int
    records_processed: int
    file_path: str | None


def compact_folder(
    spark: SparkSession, bucket: str, folder: str, single_file: bool = False
) -> CompactionReceipt:
    """Compact all rows under ``<bucket>/<folder>`` into ``<bucket>/<folder>_grouped``."""
    folder = folder.strip("/")
    return compact(read_folder(spark, bucket, folder), bucket, folder, single_file)


def compact(
    contents: FolderContents, bucket: str, folder: str, single_file: bool = False
) -> CompactionReceipt:
    """Compact ``contents`` into ``<bucket>/<folder>_grouped``, regardless of where they were read.

    Rows are not filtered or deduplicated and the input is not modified. An unreadable file fails the
    run and leaves the previous table in place. Only partitions whose input has changed are read and
    rewritten, unless the schema has changed too. ``single_file`` is for folders small enough for one
    task to merge: it overwrites ``single.parquet`` and leaves sibling files untouched.
    """
    if not contents.days:
        return CompactionReceipt(folder, contents.files, 0, None)
    output_key = f"{folder}_grouped"
    df = contents.read()
    if not single_file:
        _publish_changed_days(contents, df, f"{bucket}/{output_key}")
    elif Storage(df.sparkSession, f"{bucket}/{output_key}").exists(_INPUTS_FILE):
        raise ValueError(
            f"{output_key} is compacted by day. A single file in it would repeat every row."
        )
    else:
        output_key = f"{output_key}/{SINGLE_FILE}"
        _publish_single_file(df, f"{bucket}/{output_key}")
    return CompactionReceipt(folder, contents.files, contents.records, output_key)


def _publish_single_file(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    # Stage the rows first: a range sort reads its input twice, which would reopen every small file.
    with staged(spark, df) as df:
        # The row index spreads rows with equal or null timestamps across tasks.
        row_index = df.metadataColumn("_metadata")["row_index"]
        ordered = df.orderBy(*_time_sort_columns(df), row_index).drop("batch_date")
        replace_file(spark, path, ordered.write.parquet, join_parquet)


def _publish_changed_days(contents: FolderContents, df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    manifest = {"schema": df.schema.toNullable().json(), "days": contents.days}
    up_to_date_days = _find_up_to_date_days(Storage(spark, path), manifest)
    if up_to_date_days is None:
        return
    if up_to_date_days:
        df = contents.read(contents.days.keys() - up_to_date_days)

    def write(staging_path: str) -> None:
        _sort_partitions_by_time(
            _repartition_by_day(df, contents.records)
        ).write.parquet(staging_path, partitionBy="batch_date")
        Storage(spark, staging_path).create_text(_INPUTS_FILE, json.dumps(manifest))

    replace_folder(
        spark, path, write, keeping={f"batch_date={day}" for day in up_to_date_days}
    )


def _find_up_to_date_days(storage: Storage, manifest: dict) -> set[str] | None:
    """Return the days whose partitions are up to date, or None if the whole table is."""
    stored_manifest = (
        json.loads(storage.read_text(_INPUTS_FILE))
        if storage.exists(_INPUTS_FILE)
        else {}
    )
    if stored_manifest.get("schema") != manifest["schema"]:
        return set()
    existing_days = {name.removeprefix("batch_date=") for name in storage.children()}
    unchanged_days = {
        day
        for day, day_inputs in manifest["days"].items()
        if stored_manifest["days"].get(day) == day_inputs
    } & existing_days
    return (
        None
        if unchanged_days == manifest["days"].keys() == stored_manifest["days"].keys()
        else unchanged_days
    )


def _repartition_by_day(df: DataFrame, max_rows: int) -> DataFrame:
    """Repartition by day, splitting large days across several files."""
    if max_rows <= _SMALL_INPUT_ROWS:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, "batch_date"
        )
    return df.hint("rebalance", "batch_date")


def _sort_partitions_by_time(df: DataFrame) -> DataFrame:
    """Sort within partitions so that timestamp filters can skip row groups."""
    return df.sortWithinPartitions(*_time_sort_columns(df))


def _time_sort_columns(df: DataFrame) -> list[str]:
    return ["batch_date", *{"ingestion_ts"}.intersection(df.columns)]
