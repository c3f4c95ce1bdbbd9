import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tallyhouse.llm import vector_graph
from tallyhouse.llm.embedding_dedup import (
    IndexOptions,
    _estimate_recall,
    find_near_duplicate_vectors,
)
from tallyhouse.llm.vector_shards import ShardingOptions
from tests.checks import assert_same_rows
from tests.llm.corpora import make_df, brute_force_components, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_vectors_with_duplicates() -> np.ndarray:
    """Generate random vectors, pairs above and below the threshold, a large group and exact duplicates."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(700, 32))
    perturbed = base[:300] + rng.normal(size=(300, 32)) * rng.uniform(
        0.05, 0.45, (300, 1)
    )
    group = base[-1] + rng.normal(size=(400, 32)) * 0.05
    return rng.permutation(
        np.vstack([base, perturbed, group, group[:5], base[[1] * 30]])
    ).astype("f4")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "sharding",
    [ShardingOptions(shard_size=256), ShardingOptions(shard_size=64, fan_out=12)],
    ids=["one split", "split again"],
)
def test_links_have_no_false_positives_and_high_recall(spark, sharding):
    vectors = make_vectors_with_duplicates()
    adjacency = (
        l2_normalize(vectors.astype("f8")) @ l2_normalize(vectors.astype("f8")).T
        >= 0.95
    )
    degrees = adjacency.sum(axis=1) - 1
    labels = brute_force_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )

    df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = (
        find_near_duplicate_vectors(df, 0.95, IndexOptions(sharding))
        .sort("vec_id")
        .toPandas()
    )
    assert (result.n_links <= degrees).all()
    per_vector_recall = (result.n_links[degrees > 0] / degrees[degrees > 0]).mean()
    distinct_degrees = (
        adjacency[:, np.unique(vectors, axis=0, return_index=True)[1]].sum(axis=1) - 1
    )
    is_low_degree = (distinct_degrees > 0) & (distinct_degrees < 5)
    low_degree_recall = (result.n_links[is_low_degree] / degrees[is_low_degree]).mean()
    recall = min(
        result.n_links.sum() / degrees.sum(), per_vector_recall, low_degree_recall
    )
    assert result.audited_recall[0] == pytest.approx(recall, abs=0.002)
    for mask in degrees < 5, degrees >= 5:
        assert result.n_links[mask].sum() >= 0.98 * degrees[mask].sum()
    assert [labels[component] for component in result.component_id] == list(
        labels.values()
    )
    assert (result.component_id == list(labels.values())).mean() > 0.99
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_isolated_pairs_stay_linked_when_only_some_clusters_are_resplit(spark):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(351, 32))[[0] * 300 + [*range(1, 351)] * 2]
    vectors = centroids + rng.normal(size=centroids.shape) * 0.01
    df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    # Only the large group's clusters need a second split. Disable retries, which could mask missed links.
    options = IndexOptions(ShardingOptions(shard_size=64, fan_out=24), min_recall=0)
    result = find_near_duplicate_vectors(df, 0.95, options).sort("vec_id").toPandas()
    assert result.n_links[300:].sum() == 700
    assert result.component_id.tolist() == [0] * 300 + [*range(300, 650)] * 2


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    linked_rows = [
        (20, [1.0, 1.0]),
        (21, [1e38, 1e38]),
        (21, [1e38, 1e38]),
        (22, [1e-40, 1e-40]),
    ]
    isolated_rows = [
        *enumerate(invalid_vectors * 2),
        (30, [1.0, 1.0, 0.0]),
        (31, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    df = with_conflicting_columns(
        make_df(spark, linked_rows + isolated_rows, VECTOR_SCHEMA),
        "vector",
        "node",
        "kept",
    )
    expected = [(vec_id, 3, 20, vec_id == 20, 1.0) for vec_id, _ in linked_rows]
    expected += [(vec_id, 0, vec_id, True, 1.0) for vec_id, _ in isolated_rows]
    assert_same_rows(find_near_duplicate_vectors(df), expected)


def test_low_recall_index_is_rebuilt(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 32))
    vectors = np.vstack([base, base + rng.normal(size=base.shape) * 0.25])
    df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = find_near_duplicate_vectors(
        df, 0.95, IndexOptions(ShardingOptions(overlap=1, shard_size=64))
    )
    assert result.first().audited_recall >= 0.9


def test_large_group_does_not_mask_missed_pairs_in_recall_estimate(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(51, 32))
    centroids = base[[0] * 100 + [*range(1, 51)] * 2]
    vectors = centroids + rng.normal(size=centroids.shape) * 0.01
    # Mark all 9,900 links in the large group as found and all 100 links in the pairs as missed.
    rows = [(vector, 1, 99 * (i < 100)) for i, vector in enumerate(vectors.tolist())]
    nodes = make_df(spark, rows, "vector array<double>, copies long, n_found long")
    assert _estimate_recall(nodes, nodes, 0.95, queries=2000) == 0


def test_recall_sample_scales_with_table_size(spark):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(500, 32)).repeat(2, axis=0)
    vectors = centroids + rng.normal(size=centroids.shape) * 0.01
    rows = [(vector, 1) for vector in vectors.tolist()]
    # Mark links as found only for the vectors that a fixed-size sample of about two would select.
    n_found = (xxhash64("vector") % 500 == 0).cast("long")
    nodes = make_df(spark, rows, "vector array<double>, copies long").withColumn(
        "n_found", n_found
    )
    assert _estimate_recall(nodes, nodes, 0.95, queries=2) < 0.5


def test_recall_is_null_when_sample_has_no_links(spark):
    df = make_df(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])], VECTOR_SCHEMA)
    assert_same_rows(
        find_near_duplicate_vectors(df), [(1, 0, 1, True, None), (2, 0, 2, True, None)]
    )


def test_empty_input(spark):
    assert not find_near_duplicate_vectors(make_df(spark, [], VECTOR_SCHEMA)).collect()


def test_robust_prune_drops_occluded_candidates():
    angles = np.radians([0, 10, 12, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbors = vector_graph.robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 0, -1]]), 3, 1.2
    )
    assert neighbors.tolist() == [[1, 3, -1]]


def test_range_search_is_not_limited_by_beam_width():
    points = l2_normalize(make_vectors_with_duplicates())
    graph = vector_graph.build_graph(points[:1000], degree=12, beam=16, alpha=1.2)
    matches = vector_graph.range_search(points[:1000], graph, points[1000:], 16, 0.95)
    assert matches.sum(axis=1).max() > 200
    assert matches.sum() >= 0.99 * (points[1000:] @ points[:1000].T >= 0.95).sum()
