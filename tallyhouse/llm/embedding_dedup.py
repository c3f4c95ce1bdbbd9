"""Group near-duplicate embeddings by cosine similarity, using a flat proximity graph.

Each vector is assigned to several clusters. A robust-pruned graph is built on every shard of a
cluster, and each node's adjacency lists are merged across shards. Every vector is then queried in
each of its clusters, starting from the shard medoids, and candidates are verified in double
precision. Links are counted within the task and never shuffled, which avoids a quadratic number of
pairs for large groups.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    when,
)

from tallyhouse.llm import vector_graph, vector_shards
from tallyhouse.llm.arrays import to_list_array
from tallyhouse.llm.components import find_component_roots, label_components
from tallyhouse.llm.tasks import (
    Materializer,
    arrow_schema,
    hash_bucket,
    to_arrow_table,
    work_tables,
)
from tallyhouse.llm.vector_shards import ShardingOptions
from tallyhouse.operators.tasks import Batches
from tallyhouse.session import materialize

_ADJACENCY_SCHEMA = "node long, cluster long, neighbours array<long>"
_SEARCH_RESULT_SCHEMA = "node long, n_found long, vec_id long, other_id long"
_MAX_ATTEMPTS = 3
_AUDIT_SAMPLE_INTERVAL = 50
_FEW_LINKS = 5


@dataclass(frozen=True)
class IndexOptions:
    """Index parameters and the minimum required recall.

    A node keeps ``degree`` neighbours per shard, with pruning factor ``alpha``; ``beam`` is the
    search beam width. The recall audit samples one vector in 50 by hash and compares it with all
    others by brute force, in batches of about ``audit_queries``. Small tables are sampled at a
    higher rate to fill one batch. ``min_recall`` must hold over all sampled links, on average per
    linked vector, and on average for those linked to fewer than five distinct vectors.
    """

    sharding: ShardingOptions = ShardingOptions()
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2
    audit_queries: int = 2000
    min_recall: float = 0.9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose cosine similarity is at least ``threshold``.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other directly linked
    rows), ``component_id`` (the smallest id in the connected component), ``kept`` (whether that is
    the row's own id) and ``audited_recall``. If recall is too low, the index is rebuilt with twice
    the overlap and beam width; the job fails after three attempts. Recall is null if no sampled
    vector has a true link.

    A row has no links if its id is null, or its vector is null, empty or zero or has a null or
    non-finite element. Vectors of different dimensions never link. Duplicate rows link with each
    other, and rows that share an id share a component. Other columns are ignored.
    """
    is_valid = col("vec_id").isNotNull() & _is_finite_nonzero(col("embedding"))
    rows = embeddings.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("vector")
    )
    with work_tables(embeddings.sparkSession) as store:
        nodes = store(
            rows.filter("vector IS NOT NULL")
            .groupBy("vector")
            .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        matches, node_counts, recall = _find_links_with_recall_audit(
            nodes, threshold, options, store
        )
        n_links = col("n_found") + col("copies") - 1
        link_counts = node_counts.select(
            "vector", col("vec_id").alias("other_id"), n_links.alias("n_links")
        )
        rows = store(rows.join(link_counts, "vector", "left").drop("vector"))
        links = matches.select("vec_id", "other_id").union(
            rows.select("vec_id", "other_id")
        )
        roots = find_component_roots(links).toDF("vec_id", "root")
        return materialize(
            rows.join(roots, "vec_id", "left").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                coalesce("root", "vec_id").alias("component_id"),
                isnull("root").alias("kept"),
                lit(recall).cast("double").alias("audited_recall"),
            )
        )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _find_links_with_recall_audit(
    nodes: DataFrame, threshold: float, options: IndexOptions, store: Materializer
) -> tuple[DataFrame, DataFrame, float | None]:
    """Return the search results, the nodes with their total ``n_found``, and the audited recall."""
    for _ in range(_MAX_ATTEMPTS):
        members = store(
            vector_shards.assign_shards(nodes, threshold, options.sharding, store)
        )
        graph = store(
            _build_merged_graph(members, options).join(
                nodes.select("node", "copies"), "node"
            )
        )
        matches = store(
            _search_clusters(members.join(graph, "node"), threshold, options)
        )
        link_counts = matches.groupBy("node").agg(F.sum("n_found").alias("n_found"))
        node_counts = nodes.join(link_counts, "node", "left").fillna({"n_found": 0})
        recall = _estimate_recall(nodes, node_counts, threshold, options.audit_queries)
        if recall is None or recall >= options.min_recall:
            return matches, node_counts, recall
        retry_sharding = replace(options.sharding, overlap=2 * options.sharding.overlap)
        options = replace(options, sharding=retry_sharding, beam=2 * options.beam)
    raise RuntimeError(f"The index finds only {recall:.1%} of the audited links.")


def _build_merged_graph(members: DataFrame, options: IndexOptions) -> DataFrame:
    """Return each ``node`` with its ``clusters`` and its ``neighbours`` merged across them."""
    schema = arrow_schema(_ADJACENCY_SCHEMA)

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        points = vector_shards.normalize_vectors(shard["vector"]).astype(np.float32)
        graph = vector_graph.build_graph(
            points, options.degree, options.beam, options.alpha
        )
        nodes = shard["node"].to_numpy()
        sources = np.nonzero(graph >= 0)[0]
        neighbours = to_list_array(
            pa.array(nodes[graph[graph >= 0]]), sources, len(nodes)
        )
        return to_arrow_table([nodes, shard["cluster"].to_numpy(), neighbours], schema)

    shard_graphs = members.groupBy("cluster", "part").applyInArrow(
        build_shard_graph, _ADJACENCY_SCHEMA
    )
    merged_neighbours = sort_array(array_distinct(flatten(collect_list("neighbours"))))
    return shard_graphs.groupBy("node").agg(
        merged_neighbours.alias("neighbours"), collect_list("cluster").alias("clusters")
    )


def _search_clusters(
    members: DataFrame, threshold: float, options: IndexOptions
) -> DataFrame:
    """Query each shard of a cluster with its own vectors and those of every earlier shard.

    Returns one row per search and linked node, with its linked row count and local component id.
    """
    schema = arrow_schema(_SEARCH_RESULT_SCHEMA)
    # Also expand through points slightly below the threshold, as they may lead to more matches.
    search_threshold = threshold - (1 - threshold) / 2 - 1e-5

    def search_shard_pair(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by([("part", "ascending"), ("vec_id", "ascending")])
        shard_ids = shards["part"].to_numpy()
        target_start = int(np.searchsorted(shard_ids, shard_ids[-1]))
        vectors = vector_shards.normalize_vectors(shards["vector"])
        points = vectors[target_start:].astype(np.float32)
        queries = vectors[:target_start].astype(np.float32) if target_start else points
        edges = _get_shard_adjacency(shards[target_start:], shards)
        seeds = (
            edges[:target_start] if target_start else np.arange(len(points))[:, None]
        )
        candidates = vector_graph.range_search(
            points, edges[target_start:], queries, options.beam, search_threshold, seeds
        )
        left, right = np.nonzero(
            candidates if target_start else np.triu(candidates | candidates.T, 1)
        )
        left, right = _deduplicate_pairs(shards, left, right + target_start)
        is_match = (
            vector_graph.compute_similarities(vectors, left, vectors, right)
            >= threshold
        )
        return to_arrow_table(
            _count_links(shards, left[is_match], right[is_match]), schema
        )

    replicated = members.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    pair_keys = {"low": least("part", "other"), "high": greatest("part", "other")}
    shard_pairs = replicated.withColumns(pair_keys).groupBy("cluster", *pair_keys)
    return shard_pairs.applyInArrow(search_shard_pair, _SEARCH_RESULT_SCHEMA)


def _get_shard_adjacency(shard: pa.Table, rows: pa.Table) -> np.ndarray:
    """Return the positions in ``shard`` of each row's neighbours in the merged graph."""
    neighbours = rows["neighbours"].combine_chunks()
    targets = (
        pc.index_in(neighbours.flatten(), value_set=shard["node"])
        .fill_null(-1)
        .to_numpy()
    )
    sources = neighbours.value_parent_indices().to_numpy()
    return vector_graph.build_padded_adjacency(
        len(rows), sources[targets >= 0], targets[targets >= 0]
    )


def _deduplicate_pairs(
    shards: pa.Table, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop pairs that also share a lower-numbered cluster, so that each is counted once."""
    cluster_lists = shards["clusters"].combine_chunks()
    row_idx = cluster_lists.value_parent_indices().to_numpy()
    cluster_ids = cluster_lists.flatten().to_numpy()
    clusters = vector_graph.build_padded_adjacency(len(shards), row_idx, cluster_ids).T
    # Shorter lists are padded with -1, which must match neither the mask nor other padding.
    is_lower = (clusters >= 0) & (clusters < shards["cluster"][0].as_py())
    for left_clusters in np.where(is_lower, clusters, -2):
        for right_clusters in clusters:
            is_different = left_clusters[left] != right_clusters[right]
            left = left[is_different]
            right = right[is_different]
    return left, right


def _count_links(
    shards: pa.Table, left: np.ndarray, right: np.ndarray
) -> list[np.ndarray]:
    nodes, ids, copies = (
        shards[name].to_numpy() for name in ("node", "vec_id", "copies")
    )
    counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    component_ids = ids[label_components(len(ids), left, right)]
    return [
        values[counts > 0]
        for values in (nodes, counts.astype(np.int64), ids, component_ids)
    ]


def _estimate_recall(
    nodes: DataFrame, node_counts: DataFrame, threshold: float, queries: int
) -> float | None:
    """Estimate recall on a sample; return None if it has no true links to other vectors.

    One large group can account for nearly all links and linked vectors, masking missed isolated
    pairs. To guard against this, return the minimum of the overall recall, the mean recall per
    linked vector, and the mean recall of vectors with few links.
    """
    total_batches = max(1, math.ceil(nodes.count() / queries))
    interval = min(total_batches, _AUDIT_SAMPLE_INTERVAL)
    sample_batches = math.ceil(total_batches / interval)
    numerators = np.zeros(3)
    denominators = np.zeros(3)
    for batch_idx in range(sample_batches):
        sample = node_counts.filter(
            hash_bucket(interval * sample_batches, "vector") == interval * batch_idx
        ).toArrow()
        row_counts, vector_counts = _count_exact_neighbours(
            nodes, sample["vector"], threshold
        )
        has_links = vector_counts > 1
        expected = (row_counts - sample["copies"].to_numpy())[has_links]
        found = sample["n_found"].to_numpy()[has_links]
        is_low_degree = vector_counts[has_links] - 1 < _FEW_LINKS
        numerators += (
            found.sum(),
            (found / expected).sum(),
            (found / expected)[is_low_degree].sum(),
        )
        denominators += expected.sum(), len(expected), is_low_degree.sum()
    return min(
        (numerators[denominators > 0] / denominators[denominators > 0]).tolist(),
        default=None,
    )


def _count_exact_neighbours(
    nodes: DataFrame, queries: pa.ChunkedArray, threshold: float
) -> np.ndarray:
    """Count the rows and nodes matching each query by brute force, including self-matches."""
    queries_by_dim = {
        dim: (query_idx, points)
        for dim, query_idx, points in vector_shards.group_by_dimension(queries)
    }
    num_queries = len(queries)

    def count_matches(batches: Batches) -> Batches:
        hits = np.zeros((num_queries, 2), np.int64)
        for batch in batches:
            for dim, row_idx, points in vector_shards.group_by_dimension(
                batch["vector"]
            ):
                if dim in queries_by_dim:
                    (query_idx, query_points), copies = (
                        queries_by_dim[dim],
                        batch["copies"].to_numpy()[row_idx],
                    )
                    weights = np.column_stack([copies, np.ones_like(copies)])
                    blocks = vector_shards.iter_score_blocks(query_points, points)
                    hits[query_idx] += np.vstack(
                        [(block >= threshold) @ weights for block in blocks]
                    )
        matched_idx = np.flatnonzero(hits[:, 0])
        yield pa.record_batch(
            {
                "query": matched_idx,
                "rows": hits[matched_idx, 0],
                "nodes": hits[matched_idx, 1],
            }
        )

    hits = nodes.select("vector", "copies").mapInArrow(
        count_matches, "query long, rows long, nodes long"
    )
    totals = np.zeros((2, num_queries), np.int64)
    for query, *sums in hits.groupBy("query").sum("rows", "nodes").collect():
        totals[:, query] = sums
    return totals
