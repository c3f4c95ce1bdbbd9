"""Assign vectors to overlapping clusters and partition the clusters into task-sized shards.

Large clusters are split recursively with their own centroids, so no task holds more than
``fan_out`` centroids and their training sample, regardless of the number of vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)

from tallyhouse.llm.tasks import Materializer, arrow_schema, hash_bucket, to_arrow_table

_CENTROIDS_SCHEMA = "cluster long, blocks long, centroids binary"
_KMEANS_ITERATIONS = 8
_SAMPLES_PER_CENTROID = 8
_SCORES_PER_BLOCK = 1 << 22
# Up to this many shards, cross-shard search is cheaper than splitting the cluster.
_SHARDS_PER_CLUSTER = 4


@dataclass(frozen=True)
class ShardingOptions:
    """Each vector is assigned to its ``overlap`` nearest clusters, or one fewer in later splits.

    The target cluster size is half of ``shard_size``. Each split produces at most ``fan_out``
    clusters, using spherical k-means on a sample of about eight times as many vectors.
    """

    overlap: int = 3
    shard_size: int = 2048
    fan_out: int = 1024


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of the same dimension in double precision."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct dimension with its row indices and normalized vectors."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions).tolist():
        indices = np.flatnonzero(dimensions == dimension)
        yield dimension, indices, normalize_vectors(vectors.take(indices))


def iter_score_blocks(left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all pairwise dot products in row blocks of bounded size."""
    block_size = max(1, _SCORES_PER_BLOCK // len(right))
    return (
        left[start : start + block_size] @ right.T
        for start in range(0, len(left), block_size)
    )


def assign_shards(
    nodes_df: DataFrame,
    threshold: float,
    options: ShardingOptions,
    materialize: Materializer,
) -> DataFrame:
    """Return a row per ``node`` and ``cluster``, with shard index ``part`` and count ``parts``.

    Vectors start in one cluster per dimension. A cluster that retains over half of its parent is
    mostly one group of near-duplicates. Reclustering cannot separate those, so it is only
    hash-partitioned.
    """
    node_columns = "node", "vec_id", "vector"
    members_df = nodes_df.select(
        *node_columns, size("vector").cast("long").alias("cluster")
    )
    sizes_df = materialize(members_df.groupBy("cluster").count())
    should_split = col("count") > options.shard_size
    leaf_dfs = []
    level_options = options
    while True:
        num_shards = ceil(col("count") / options.shard_size).cast("int").alias("parts")
        leaf_dfs.append(
            members_df.join(
                sizes_df.filter(~should_split).select("cluster", num_shards), "cluster"
            )
        )
        if (
            large_clusters_df := sizes_df.filter(should_split).select(
                "cluster", "count"
            )
        ).isEmpty():
            break
        members_df = materialize(
            _split_large_clusters(
                members_df.select(*node_columns, "cluster"),
                large_clusters_df,
                threshold,
                level_options,
            )
        )
        sizes_df = materialize(members_df.groupBy("cluster", "parent_count").count())
        too_large = col("count") > _SHARDS_PER_CLUSTER * options.shard_size
        should_split = too_large & (2 * col("count") <= col("parent_count"))
        level_options = replace(options, overlap=max(1, options.overlap - 1))
    shard_index = hash_bucket(col("parts"), "vector", "cluster").alias("part")
    return reduce(
        DataFrame.union,
        (df.select(*node_columns, "cluster", "parts", shard_index) for df in leaf_dfs),
    )


def _split_large_clusters(
    members_df: DataFrame,
    large_clusters_df: DataFrame,
    threshold: float,
    options: ShardingOptions,
) -> DataFrame:
    """Reassign members of large clusters to child clusters, recording their ``parent_count``."""
    schema = arrow_schema(_CENTROIDS_SCHEMA)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        cluster, cluster_size, num_blocks = (
            sample[name][0].as_py() for name in ("cluster", "count", "blocks")
        )
        target_k = math.ceil(2 * options.overlap * cluster_size / options.shard_size)
        points = normalize_vectors(sample.sort_by("vec_id")["vector"]).astype(
            np.float32
        )
        centroids = _k_means(points, min(target_k, options.fan_out, len(points)))
        # Multiple centroids within one near-duplicate group would separate linked vectors.
        is_duplicate = np.triu(centroids @ centroids.T >= threshold, 1).any(axis=0)
        return to_arrow_table(
            [[cluster], [num_blocks], [centroids[~is_duplicate].tobytes()]], schema
        )

    def assign_clusters(block: pa.Table, model: pa.Table) -> pa.Table:
        nearest = np.zeros((len(block), 1), np.int64)
        if len(block) and len(model):
            points = normalize_vectors(block["vector"])
            centroids = np.frombuffer(model["centroids"][0].as_py(), np.float32)
            nearest = _find_nearest_centroids(
                points, centroids.reshape(-1, points.shape[1]), options.overlap
            )
        rows = block.take(np.arange(len(block)).repeat(nearest.shape[1]))
        return rows.append_column("child", pa.array(nearest.ravel()))

    # Hash-partition each cluster into blocks and use block 0 as a random training sample.
    num_blocks = ceil(col("count") / (_SAMPLES_PER_CENTROID * options.fan_out))
    bucketed_df = members_df.join(
        large_clusters_df.withColumn("blocks", num_blocks), "cluster"
    )
    bucketed_df = bucketed_df.withColumn(
        "block", hash_bucket(col("blocks"), "cluster", "vector").cast("long")
    )
    models_df = (
        bucketed_df.filter("block = 0")
        .groupBy("cluster")
        .applyInArrow(fit_centroids, _CENTROIDS_SCHEMA)
    )
    replicated_models_df = models_df.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    cogrouped = bucketed_df.groupBy("cluster", "block").cogroup(
        replicated_models_df.groupBy("cluster", "block")
    )
    assigned_df = cogrouped.applyInArrow(
        assign_clusters, f"{bucketed_df.schema.toNullable().toDDL()}, child long"
    )
    child_cluster = shiftrightunsigned(xxhash64("cluster", "child"), 1).alias("cluster")
    return assigned_df.select(
        "node", "vec_id", "vector", child_cluster, col("count").alias("parent_count")
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    centroids = np.random.default_rng(0).choice(points, k, replace=False)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids, 1)[:, 0], points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    score_blocks, k = iter_score_blocks(points, centroids), min(k, len(centroids))
    return np.vstack(
        [np.argpartition(-scores, k - 1)[:, :k].copy() for scores in score_blocks]
    )
