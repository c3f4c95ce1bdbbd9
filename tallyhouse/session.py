"""Spark session configuration and shared working directory management."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage import Storage

REQUIRED_SPARK_CONF = {
    # Spark's default, INT96, has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # pandas writes nanosecond timestamps, which Spark cannot read by default.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # JSON with duplicate keys is still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Store variants in a fixed layout that any Parquet reader can open and copy.
    "spark.sql.variant.inferShreddingSchema": "false",
    "spark.sql.parquet.variant.annotateLogicalType.enabled": "false",
}

# Defaults applied only when not already set on the session.
PREFERRED_SPARK_CONF = {
    # Otherwise a small cached result keeps all shuffle partitions and is written as many files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Counter lookups run slower when whole-stage codegen fuses them all into one method.
    "spark.sql.codegen.hugeMethodLimit": "4000",
    # Each task sorts the snapshots in its split, which take 30x their on-disk size in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
}

_SCRATCH_CONF_KEY = "spark.tallyhouse.scratch"


def start_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session for one job. Master, memory and parallelism are left to the launcher."""
    builder = (
        SparkSession.builder.appName(name)
        # Capturing the Python call site of every expression takes longer than running a small job.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false").config(
            map=dict(settings or {})
        )
    )
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings and preferred defaults to an existing session."""
    for key, value in REQUIRED_SPARK_CONF.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SPARK_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique working path under the shared directory."""
    root = spark.conf.get(_SCRATCH_CONF_KEY, None) or get_shared_folder(spark)
    return f"{root}/tallyhouse-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Redirect working paths and checkpoints to a scratch directory that is deleted on exit."""
    with own_folder(spark) as scratch_dir:
        shared_dir = get_shared_folder(spark)
        spark.conf.set(_SCRATCH_CONF_KEY, scratch_dir)
        spark.sparkContext.setCheckpointDir(scratch_dir)
        try:
            yield
        finally:
            spark.conf.unset(_SCRATCH_CONF_KEY)
            spark.sparkContext.setCheckpointDir(shared_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory so they survive executor loss.

    This also gives Spark accurate size statistics for deciding whether to broadcast the result.
    """
    return _write_and_read_back(
        rows.sparkSession, rows, new_work_folder(rows.sparkSession)
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but bind the result to ``spark`` and delete its files on exit."""
    with own_folder(spark) as staging_dir:
        yield _write_and_read_back(spark, rows, staging_dir)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves partitioning and ordering."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def own_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared directory and delete it on exit."""
    storage = Storage(spark, get_shared_folder(spark))
    name = storage.reserve("tallyhouse")
    try:
        yield f"{storage.root}/{name}"
    finally:
        storage.discard(name)


def _write_and_read_back(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
