"""Read the contents of a bucket directory as a single table that can be filtered by day."""

from collections.abc import Collection
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, arrays_overlap, col, lit
from pyspark.sql.types import StructType

from tallyhouse.drift import make_name_suffix, union_widened
from tallyhouse.functions.batches import UNSTAMPED, batch_date
from tallyhouse.session import materialize
from tallyhouse.sinks.table import Table
from tallyhouse.sources.bucket import has_loose_files, list_bucket_objects
from tallyhouse.sources.parquet_objects import (
    FileSummary,
    describe_files,
    filter_parquet_objects,
    read_files,
    summarize_files,
)
from tallyhouse.storage import Storage


class FolderContents:
    """Standalone Parquet files, an ingested lake table, or both after a switch to lake ingestion.

    ``days`` maps each non-empty day (Madrid time) to a fingerprint of its inputs. If a day's
    fingerprint is unchanged, so are its rows.
    """

    def __init__(self, standalone_files: DataFrame | None, lake: Table | None = None):
        self._loose = standalone_files
        self._lake = lake if lake and lake.partitions else None
        self._summary = FileSummary(0, 0, StructType(), {})
        if standalone_files is not None:
            self._summary = summarize_files(describe_files(standalone_files))
        writes_by_day = self._lake.writes if self._lake else {}
        self.days = {
            day: [self._summary.days.get(day), *writes_by_day.get(day, [])]
            for day in sorted(self._summary.days | writes_by_day)
        }

    @property
    def files(self) -> int:
        lake_file_count = len(self._lake.read()._jdf.inputFiles()) if self._lake else 0
        return self._summary.files + lake_file_count

    @cached_property
    def records(self) -> int:
        return self._summary.rows + (self._lake.read().count() if self._lake else 0)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read ``days`` (default: all) with the merged schema of all files, plus ``batch_date``."""
        dfs = [self._lake.read(days)] if self._lake else []
        if self._summary.rows:
            dfs.append(self._loose_rows(days))
        if not dfs:
            raise FileNotFoundError("The folder holds no rows.")
        return reduce(union_widened, dfs)

    def _loose_rows(self, days: Collection[str] | None) -> DataFrame:
        files = self._loose
        requested_days = lit(sorted(days or [])).cast("array<string>")
        if days is not None:
            matching_files = describe_files(files).filter(
                arrays_overlap("days", requested_days)
            )
            files = files.join(matching_files, "object_key", "left_semi")
            files = files.repartition(
                files.sparkSession.sparkContext.defaultParallelism
            )
        df = read_files(files, self._summary.schema)
        has_timestamp = dict(df.dtypes).get("ingestion_ts") == "timestamp"
        df = df.withColumnRenamed(
            "batch_date", f"batch_date_{make_name_suffix('batch_date')}"
        )
        df = df.withColumn(
            "batch_date",
            batch_date("ingestion_ts") if has_timestamp else lit(UNSTAMPED),
        )
        return (
            df
            if days is None
            else df.filter(array_contains(requested_days, col("batch_date")))
        )


def read_objects(objects: DataFrame, folder: str) -> FolderContents:
    """Read the Parquet files at any depth under ``folder`` from a DataFrame of bucket objects."""
    return FolderContents(filter_parquet_objects(objects, folder))


def read_folder(spark: SparkSession, bucket: str, folder: str) -> FolderContents:
    """Read the standalone Parquet files and the lake table, if any, under ``<bucket>/<folder>``."""
    if not Storage(spark, bucket).exists():
        raise FileNotFoundError(f"The bucket does not exist: {bucket}")
    path = f"{bucket}/{folder}"
    standalone_files = None
    if has_loose_files(spark, path):
        # Materialize the listing so that every step sees the same files.
        listing = materialize(
            filter_parquet_objects(list_bucket_objects(spark, bucket, folder), folder)
        )
        standalone_files = listing.repartition(
            spark.sparkContext.defaultParallelism, "object_key"
        )
    return FolderContents(standalone_files, Table(spark, path))
