"""Versioned Parquet tables with atomic updates across multiple partitions or keys."""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tallyhouse import drift
from tallyhouse.session import staged
from tallyhouse.sinks.versions import Manifest, VersionedFolder

# Once a partition spans this many writes, the next write compacts it to limit small files.
_CROWDED = 16
# In keyed tables, compaction includes a partition's first and largest write only at this interval.
_FULL_MERGE_EVERY = 256

# Metadata columns of keyed tables: the write sequence number and the tombstone flag.
_WRITE, _REMOVED = "_write", "_removed"


class Table:
    """A versioned table made of *segments*, each holding the active partitions of one write.

    ``partition_by`` names a low-cardinality column with simple, non-null values, such as a date.
    An existing table reads it from its manifest. Metadata stored in ``notes``, such as streaming
    progress, is committed atomically with the next write.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._folder = VersionedFolder(spark, path)
        self.path = self._folder.path
        self.partition_by = self._folder.manifest.get("partition_by", partition_by)
        self.notes: dict[str, Any] = dict(self._folder.manifest.get("notes", {}))
        if partition_by not in (None, self.partition_by):
            raise ValueError(f"{self.path} is not partitioned by {partition_by}.")

    @property
    def exists(self) -> bool:
        return bool(self._folder.manifest)

    @property
    def schema(self) -> StructType | None:
        return _parse_schema(self._folder.manifest["schema"]) if self.exists else None

    @property
    def partitions(self) -> list[str]:
        return sorted(self.writes)

    @property
    def writes(self) -> dict[str, list[str]]:
        """Mapping of each partition to the versions that contain its rows, oldest first."""
        versions = defaultdict(list)
        for segment in self._segments:
            for partition in segment["partitions"]:
                versions[partition].append(segment["version"])
        return dict(versions)

    @property
    def newest_folders(self) -> list[str]:
        """Directories created by the most recent write."""
        return [
            path
            for segment in self._segments[-1:]
            for path in self._segment_folders(segment)
        ]

    def partitions_from(self, first: object) -> list[str]:
        """Return the partitions that sort at or after ``first``."""
        return [partition for partition in self.partitions if partition >= str(first)]

    def require_note(self, name: str, value: Any) -> None:
        """Record a setting the data depends on, raising if the table has a different value."""
        if self.notes.setdefault(name, value) != value:
            raise ValueError(
                f"{self.path} was made with {name} {self.notes[name]}, not {value}."
            )

    def read(
        self, partitions: Iterable[object] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others.

        ``among`` is an optional DataFrame of key columns used to filter rows with a semi join.
        """
        if not self.exists:
            raise FileNotFoundError(f"No table is published at {self.path}.")
        selected_partitions = set(
            self.partitions if partitions is None else map(str, partitions)
        )

        def read_partitions(partition_values: set[str]) -> DataFrame:
            df = self._scan(_prune_segments(self._segments, partition_values))
            if among is None:
                return df
            return df.join(among, among.columns, "left_semi").select(df["*"])

        if not self._key:
            return read_partitions(selected_partitions)
        to_merge = {
            partition
            for partition, versions in self.writes.items()
            if len(versions) > 1
        } & selected_partitions
        latest_df = read_partitions(selected_partitions - to_merge).union(
            self._latest(read_partitions(to_merge), self._key)
        )
        return latest_df.filter(~col(_REMOVED)).drop(_WRITE, _REMOVED)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._publish(rows, [], rows.schema, key=None)

    def update(self, rows: DataFrame, replacing: Iterable[object] = ()) -> None:
        """Drop the partitions in ``replacing`` and append ``rows``. Other files are unchanged."""
        if self._key or not self.partition_by:
            raise ValueError(
                f"{self.path} can only be upserted into or replaced whole."
            )
        to_drop = set(map(str, replacing))
        if to_compact := self._spread_over(_CROWDED) - to_drop:
            rows = drift.union_widened(self.read(to_compact), rows)
        self._add(
            rows,
            _prune_segments(
                self._segments, set(self.partitions) - to_drop - to_compact
            ),
        )

    def upsert(
        self, rows: DataFrame, key: Sequence[str], instead_of: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique per key and partition.

        Only changes are written; reads take the latest row per key (merge-on-read). If
        ``instead_of`` holds the stored rows that ``rows`` was derived from, those missing from
        ``rows`` are deleted and unchanged ones are not rewritten.
        """
        key = list(dict.fromkeys([*key, self.partition_by]))
        if self.exists and key != self._key:
            raise ValueError(f"{self.path} does not have the key {key}.")
        write_number = self._folder.manifest.get("number", 0) + 1
        changes_df = _diff_rows(rows, instead_of, key).withColumn(
            _WRITE, lit(write_number)
        )
        is_full_compaction = write_number % _FULL_MERGE_EVERY == 0
        if not (to_compact := self._spread_over(2 if is_full_compaction else _CROWDED)):
            self._add(changes_df, self._segments, key)
            return
        retained_segments = []
        compacted_segments = []
        writes = self.writes
        for segment in self._segments:
            to_rewrite = {
                partition
                for partition in to_compact
                if is_full_compaction or writes[partition][0] != segment["version"]
            }
            compacted_segments += _prune_segments([segment], to_rewrite)
            retained_segments += _prune_segments([segment], writes.keys() - to_rewrite)
        with staged(self.spark, changes_df) as changes_df:
            changes_df = self._latest(
                drift.union_widened(self._scan(compacted_segments), changes_df), key
            )
            if is_full_compaction:
                has_older_rows = (
                    ~col(self.partition_by).cast("string").isin(*to_compact)
                )
                changes_df = changes_df.filter(~col(_REMOVED) | has_older_rows)
            self._add(changes_df, retained_segments, key)

    @property
    def _segments(self) -> list[Manifest]:
        return self._folder.manifest.get("segments", [])

    @property
    def _key(self) -> list[str] | None:
        return self._folder.manifest.get("key")

    def _spread_over(self, min_writes: int) -> set[str]:
        return {
            partition
            for partition, versions in self.writes.items()
            if len(versions) >= min_writes
        }

    def _segment_folders(self, segment: Manifest) -> list[str]:
        version_dir = f"{self.path}/{segment['version']}"
        if not self.partition_by:
            return [version_dir]
        return [
            f"{version_dir}/{self.partition_by}={value}"
            for value in segment["partitions"]
        ]

    def _scan(self, segments: list[Manifest]) -> DataFrame:
        paths_by_schema = defaultdict(list)
        schema = self.schema
        for segment in segments:
            paths_by_schema[segment["schema"]] += self._segment_folders(segment)
        # ignoreInvalidPartitionPaths lets one scan discover partitions across version directories.
        options = {"basePath": self.path, "ignoreInvalidPartitionPaths": "true"}
        reader = self.spark.read.options(**options)
        scans = [
            drift.conform_to_schema(
                reader.schema(_parse_schema(schema_json)).parquet(*paths), schema
            )
            for schema_json, paths in paths_by_schema.items()
            if paths
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else drift.create_empty_df(self.spark, schema)
        )

    @staticmethod
    def _latest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the latest row per key. Each window partition has at most one row per write."""
        row_number = F.row_number().over(Window.partitionBy(*key).orderBy(desc(_WRITE)))
        return rows.withColumn("_age", row_number).filter("_age = 1").drop("_age")

    def _add(
        self,
        rows: DataFrame,
        retained_segments: list[Manifest],
        key: list[str] | None = None,
    ) -> None:
        schema = drift.apply_declared_types(
            drift.widen(self.schema or rows.schema, rows.schema)
        )
        self._publish(
            rows,
            [segment for segment in retained_segments if segment["partitions"]],
            schema,
            key,
        )

    def _publish(
        self,
        rows: DataFrame,
        retained_segments: list[Manifest],
        schema: StructType,
        key: list[str] | None,
    ) -> None:
        if self.partition_by:
            # Cluster rows by partition, splitting large partitions and coalescing small ones.
            rows = rows.hint("rebalance", self.partition_by)

        def write_version(version: str) -> Manifest:
            rows.write.parquet(f"{self.path}/{version}", partitionBy=self.partition_by)
            names = self._folder.storage.children(version) if self.partition_by else []
            partition_values = [name.partition("=")[2] for name in names if "=" in name]
            new_segment = {
                "version": version,
                "schema": _serialize_schema(rows.schema),
                "partitions": partition_values,
            }
            return {
                "partition_by": self.partition_by,
                "key": key,
                "schema": _serialize_schema(schema),
                "segments": [*retained_segments, new_segment],
                "builds_on": [segment["version"] for segment in retained_segments],
                "notes": self.notes,
            }

        self._folder.publish(write_version)


def collect_partition_values(rows: DataFrame, partition_col: Column | str) -> set:
    """Collect distinct non-null partition values. For low-cardinality columns like day or shard."""
    return {row[0] for row in rows.select(partition_col).distinct().collect()} - {None}


def _prune_segments(
    segments: list[Manifest], partition_values: set[str]
) -> list[Manifest]:
    return [
        {
            **segment,
            "partitions": sorted(partition_values.intersection(segment["partitions"])),
        }
        for segment in segments
    ]


def _diff_rows(rows: DataFrame, before: DataFrame | None, key: list[str]) -> DataFrame:
    """Return new and changed ``rows``, plus tombstones for keys found only in ``before``."""
    if before is None:
        return rows.withColumn(_REMOVED, lit(False))
    row_struct = struct(*map(drift.column_named, rows.columns))
    new_df = rows.select(*key, row_struct.alias("_new"))
    old_df = before.select(*key, row_struct.alias("_old"))
    changed_df = new_df.join(old_df, key, "full").filter("NOT _new <=> _old")
    return changed_df.select(
        inline(array(coalesce("_new", "_old"))), isnull("_new").alias(_REMOVED)
    )


def _serialize_schema(schema: StructType) -> str:
    return schema.toNullable().json()


def _parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))
