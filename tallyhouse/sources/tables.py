"""Batch and streaming readers for Parquet tables."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, timestamp_micros
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.operators.tasks import repartition_small_scan
from tallyhouse.session import configure_session
from tallyhouse.sinks.table import Table
from tallyhouse.sources.catalog import CounterCatalog
from tallyhouse.storage import Storage

# A directory containing each input table as <name>.parquet, or a mapping of table names to paths.
DataLocation = str | Mapping[str, str]


def get_table_paths(folder: str) -> dict[str, str]:
    """Map each input table name to its path under ``folder``."""
    return {
        name: posixpath.join(folder, f"{name}.parquet") for name in schemas.INPUT_TABLES
    }


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``path`` as a versioned table if it is one, otherwise as a Parquet file or dataset.

    ``schema`` applies only to plain Parquet input. By default, all columns are read.
    """
    if not Storage(spark, path).exists():
        raise FileNotFoundError(f"The input does not exist: {path}")
    if (table := Table(spark, path)).exists:
        return table.read()
    df = _normalize_ingestion_ts(spark.read.load(path, "parquet", schema))
    # Partition discovery infers a compacted table's date partition values as integers.
    has_int_batch_date = dict(df.dtypes).get("batch_date") == "int"
    return (
        df.withColumn("batch_date", col("batch_date").cast("string"))
        if has_int_batch_date
        else df
    )


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet directory or single file at ``path``."""
    if Table(spark, path).exists:
        raise ValueError(
            f"{path} is a versioned table, whose rows change. It cannot be streamed."
        )
    reader = spark.readStream.schema(schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if Storage(spark, path).is_file():
        # The file source requires a directory or glob, so build a glob matching only this file.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return reader.parquet(path)


class DataFolder:
    """Reader for input tables stored as Parquet files, datasets or (batch only) versioned tables."""

    def __init__(
        self,
        spark: SparkSession,
        data: DataLocation,
        bytes_per_batch: int | None = None,
    ):
        self._spark = configure_session(spark)
        self._paths = data if isinstance(data, Mapping) else get_table_paths(data)
        self._bytes_per_batch = bytes_per_batch

    def snapshots(self) -> DataFrame:
        """Read the compacted snapshot history."""
        return self._read("status_snapshots")

    def arrivals(self) -> DataFrame:
        """Read the snapshots delivered since the last compaction."""
        return self._read("incoming_snapshots")

    def responses(self) -> DataFrame:
        """Read the raw service responses."""
        return repartition_small_scan(self._read("status_responses", schemas.RESPONSE))

    def bucket_objects(self) -> DataFrame:
        """Read the table of small bucket objects, with one row per file."""
        objects = repartition_small_scan(
            self._read("lake_objects", schemas.BUCKET_OBJECT)
        )
        return objects.withColumn("size_bytes", length("content").cast("long"))

    def report_runs(self) -> DataFrame:
        return self._read("report_runs", schemas.REPORT_RUN)

    def counter_sources(self) -> DataFrame:
        return self._read("counter_sources", schemas.COUNTER_SOURCE)

    def catalog(self) -> CounterCatalog:
        return CounterCatalog.load(self.counter_sources())

    def snapshot_stream(self) -> DataFrame:
        return self._stream("status_snapshots", schemas.SNAPSHOT)

    def arrival_stream(self) -> DataFrame:
        return self._stream("incoming_snapshots", schemas.ARRIVAL)

    def response_stream(self) -> DataFrame:
        return self._stream("status_responses", schemas.RESPONSE)

    def _path(self, name: str) -> str:
        if name not in self._paths:
            raise ValueError(f"No path is given for the table {name}.")
        return self._paths[name]

    def _read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return read_table(self._spark, self._path(name), schema)

    def _stream(self, name: str, schema: StructType) -> DataFrame:
        return stream_table(
            self._spark, self._path(name), schema, self._bytes_per_batch
        )


def _normalize_ingestion_ts(df: DataFrame) -> DataFrame:
    """Convert ``ingestion_ts`` from epoch nanoseconds or ``timestamp_ntz`` (UTC) to a timestamp."""
    dtype = dict(df.dtypes).get("ingestion_ts")
    if dtype == "bigint":
        micros_expr = "ingestion_ts div 1000"
    elif dtype == "timestamp_ntz":
        micros_expr = (
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', ingestion_ts)"
        )
    else:
        return df
    return df.withColumn("ingestion_ts", timestamp_micros(expr(micros_expr)))
