"""Publish outputs to fixed paths that contain only current data and are readable by any tool.

A directory is staged next to its target and then renamed into place. The previous contents move
to the sibling ``<target>.history``, where they stay until the owner's retention policy deletes
them. A single file is renamed over its previous version.
"""

import posixpath
from collections.abc import Callable, Collection, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import own_folder
from tallyhouse.storage import Storage
from tallyhouse.task_files import TaskFiles, resolve_task_uri

HISTORY_SUFFIX = ".history"

# Writes output to a new directory at the given path.
Writer = Callable[[str], None]
# Streams part files into a single file. Each part stays open only until the next is requested.
Joiner = Callable[[Iterator[pa.NativeFile], pa.NativeFile], None]


def replace_folder(
    spark: SparkSession, path: str, write: Writer, keeping: Collection[str] = ()
) -> None:
    """Call ``write`` on a staging directory, then replace the contents of ``path`` with it.

    Entries of ``path`` listed in ``keeping`` are preserved. If the write or a rename fails,
    ``path`` is left unchanged.
    """
    storage, name = _split_path(spark, path)
    staging_dir = storage.reserve(f"{name}.draft")
    archive_dir = f"{name}{HISTORY_SUFFIX}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    try:
        write(f"{storage.root}/{staging_dir}")
        if keeping:
            moves = _plan_entry_moves(storage, name, staging_dir, archive_dir, keeping)
        else:
            moves = [(name, archive_dir)] * storage.exists(name) + [(staging_dir, name)]
        _move_with_rollback(storage, list(moves))
    finally:
        storage.discard(staging_dir)


def replace_file(spark: SparkSession, path: str, write: Writer, merge: Joiner) -> None:
    """Write part files in parallel, then merge them in order into ``path`` in a single task."""
    storage, name = _split_path(spark, path)
    target_uri = resolve_task_uri(spark, storage.root)
    with own_folder(spark) as scratch_dir:
        write(scratch_dir)
        part_names = [
            entry
            for entry in Storage(spark, scratch_dir).children()
            if entry.startswith("part-")
        ]
        # Task and file numbers can exceed their zero padding, so a lexicographic sort is not enough.
        part_names.sort(key=lambda entry: (int(entry.split("-")[1]), len(entry), entry))
        source_uri = resolve_task_uri(spark, scratch_dir)

        def open_parts() -> Iterator[pa.NativeFile]:
            for part in map(TaskFiles(source_uri).open, part_names):
                with part:
                    yield part

        def publish(batches: Iterator) -> Iterator:
            with TaskFiles(target_uri).writing(name) as output_file:
                merge(open_parts(), output_file)
            return batches

        spark.range(1, numPartitions=1).mapInArrow(publish, "id long").collect()


def join_parquet(parts: Iterator[pa.NativeFile], joined: pa.NativeFile) -> None:
    """Merge Parquet files one record batch at a time, as their bytes cannot be concatenated."""
    files = map(pq.ParquetFile, parts)
    first_file = next(files)
    with pq.ParquetWriter(joined, first_file.schema_arrow) as writer:
        for file in chain([first_file], files):
            for batch in file.iter_batches():
                writer.write_batch(batch)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet directory at ``path`` with ``df`` and read it back."""
    spark = df.sparkSession
    replace_folder(spark, path, df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)


def _split_path(spark: SparkSession, path: str) -> tuple[Storage, str]:
    if not path.strip("/"):
        raise ValueError("The target must be named.")
    parent, name = posixpath.split(Storage(spark, path).full_name())
    return Storage(spark, parent), name


def _plan_entry_moves(
    storage: Storage,
    target_dir: str,
    staging_dir: str,
    archive_dir: str,
    keeping: Collection[str],
) -> Iterator[tuple[str, str]]:
    """Yield the moves that replace each entry, with underscore-prefixed metadata entries last."""
    old = set(storage.children(target_dir)) - set(keeping)
    new = set(storage.children(staging_dir))
    for entry in sorted(old | new, key=lambda name: (name.startswith("_"), name)):
        if entry in old:
            yield f"{target_dir}/{entry}", f"{archive_dir}/{entry}"
        if entry in new:
            yield f"{staging_dir}/{entry}", f"{target_dir}/{entry}"


def _move_with_rollback(storage: Storage, moves: list[tuple[str, str]]) -> None:
    completed_moves = []
    try:
        for move in moves:
            storage.move(*move)
            completed_moves.append(move)
    except BaseException:
        for source, target in reversed(completed_moves):
            storage.move(target, source)
        raise
