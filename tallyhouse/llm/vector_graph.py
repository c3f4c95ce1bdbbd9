"""Batched construction and search of the proximity graph for one shard of unit vectors.

Implements the graph from Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor
Search on a Single Node" (2019). Each row of an adjacency array lists one node's neighbors, padded
with -1.
"""

import numpy as np

_QUERY_BATCH_SIZE = 256
_VALUES_PER_BATCH = 1 << 18


def compute_similarities(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
):
    """Return the dot product of ``left[rows[i]]`` and ``right[columns[i]]`` for each ``i``."""
    products = np.empty(len(rows), left.dtype)
    batch_size = max(1, _VALUES_PER_BATCH // left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        pairs = left.take(rows[batch], axis=0), right.take(columns[batch], axis=0)
        products[batch] = np.einsum("ij,ij->i", *pairs)
    return products


def find_medoid(points: np.ndarray) -> int:
    return int((points @ points.mean(axis=0)).argmax())


def build_padded_adjacency(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build a padded adjacency array from edges sorted by source node."""
    slots = np.arange(len(sources)) - np.searchsorted(sources, sources)
    adjacency = np.full((num_nodes, slots.max(initial=0) + 1), -1)
    adjacency[sources, slots] = targets
    return adjacency


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Insert points in growing batches: search, prune the visited nodes, then add reverse edges."""
    entry_point = find_medoid(points)
    graph = np.full((len(points), degree), -1)
    order = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(points)), entry_point)
    )
    num_inserted = 0
    while num_inserted < len(order):
        batch = order[
            num_inserted : num_inserted + min(num_inserted // 2 + 1, _QUERY_BATCH_SIZE)
        ]
        num_inserted += len(batch)
        visited = greedy_search(points, graph, entry_point, points[batch], beam)
        graph[batch] = robust_prune(points, batch, visited, degree, alpha)
        _add_reverse_edges(points, graph, batch, alpha)
    return graph


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_point: int,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a beam search of width ``beam`` and return the nodes expanded for each query."""
    query_indices = np.arange(len(queries))
    nodes = np.full((len(queries), beam), -1)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    nodes[:, 0], scores[:, 0] = entry_point, queries @ points[entry_point]
    unexpanded = nodes >= 0
    # Padding (-1) indexes the extra last column, which is always marked as seen.
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, [entry_point, -1]] = True
    visited = []
    while (active := unexpanded.any(axis=1)).any():
        best = np.where(unexpanded, scores, -np.inf).argmax(axis=1)
        unexpanded[query_indices, best] = False
        visited.append(np.where(active, nodes[query_indices, best], -1))
        neighbors = np.where(active[:, None], graph[visited[-1]], -1)
        is_new = ~seen[query_indices[:, None], neighbors]
        rows = np.nonzero(is_new)[0]
        new_nodes = neighbors[is_new]
        seen[rows, new_nodes] = True
        neighbor_scores = np.full(neighbors.shape, -np.inf, np.float32)
        neighbor_scores[is_new] = compute_similarities(queries, rows, points, new_nodes)
        merged = [
            np.hstack(pair)
            for pair in (
                (scores, neighbor_scores),
                (nodes, neighbors),
                (unexpanded, is_new),
            )
        ]
        top_indices = (
            np.argsort(-merged[0], axis=1)[:, :beam]
            + query_indices[:, None] * merged[0].shape[1]
        )
        scores, nodes, unexpanded = (values.take(top_indices) for values in merged)
    return np.stack(visited, axis=1)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbors per node.

    Repeatedly pick the closest candidate and prune those ``alpha`` times closer to it than to
    the node.
    """
    rows = np.arange(len(nodes))
    candidate_vectors = points[candidates]

    def compute_distances(centers: np.ndarray) -> np.ndarray:
        """Return half the squared distance from each row's center to its candidates."""
        return np.maximum(
            1 - (candidate_vectors @ points[centers][:, :, None])[:, :, 0], 0
        )

    node_distances = compute_distances(nodes)
    eligible = (candidates >= 0) & (candidates != nodes[:, None])
    neighbors = np.full((len(nodes), degree), -1)
    for slot in range(degree):
        closest = candidates[
            rows, np.where(eligible, node_distances, np.inf).argmin(axis=1)
        ]
        neighbors[:, slot] = np.where(eligible.any(axis=1), closest, -1)
        eligible &= (alpha**2 * compute_distances(closest) > node_distances) & (
            candidates != closest[:, None]
        )
    return neighbors


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    beam: int,
    min_similarity: float,
    seed_nodes: np.ndarray | None = None,
) -> np.ndarray:
    """Return a query-by-point boolean mask of the matches found at or above ``min_similarity``.

    A greedy search from the medoid finds the initial matches. The search then follows edges in
    both directions while it stays in range, so results are not limited by the beam width. It also
    expands from ``seed_nodes``, the nodes already known to be near each query.
    """
    edges = np.zeros((len(points), len(points) + 1), bool)
    edges[np.arange(len(points))[:, None], graph] = True
    edges = np.packbits(edges[:, :-1] | edges[:, :-1].T, axis=1)
    matches = np.zeros((len(queries), len(points)), bool)
    entry_point = find_medoid(points)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
        visited = greedy_search(points, graph, entry_point, queries[batch], beam)
        if seed_nodes is not None:
            visited = np.hstack([visited, seed_nodes[batch]])
        seen = np.zeros((len(batch), len(points) + 1), bool)
        seen[batch[:, None] - start, visited] = True
        seen = seen[:, :-1]
        rows, columns = np.nonzero(seen)
        while (
            in_range := compute_similarities(queries, batch[rows], points, columns)
            >= min_similarity
        ).any():
            rows, columns = rows[in_range], columns[in_range]
            matches[batch[rows], columns] = True
            active_rows, row_starts = np.unique(rows, return_index=True)
            neighbors = [
                np.bitwise_or.reduce(edges[hits])
                for hits in np.split(columns, row_starts[1:])
            ]
            neighbors = np.unpackbits(
                np.stack(neighbors), axis=1, count=len(points)
            ).view(bool)
            rows, columns = np.nonzero(neighbors & ~seen[active_rows])
            rows = active_rows[rows]
            seen[rows, columns] = True
    return matches


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, new_nodes: np.ndarray, alpha: float
) -> None:
    """Add each new node to its neighbors' candidates and re-prune their adjacency lists."""
    degree = graph.shape[1]
    sources = np.repeat(new_nodes, degree)
    targets = graph[new_nodes].ravel()
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
    nodes, node_indices, edge_counts = np.unique(
        targets[order], return_inverse=True, return_counts=True
    )
    candidates = np.hstack(
        [graph[nodes], build_padded_adjacency(len(nodes), node_indices, sources[order])]
    )
    # Batch nodes with similar candidate counts to minimize work spent on padding.
    prune_order = np.argsort(edge_counts, kind="stable")
    for start in range(0, len(nodes), _QUERY_BATCH_SIZE):
        batch = prune_order[start : start + _QUERY_BATCH_SIZE]
        batch_candidates = candidates[batch, : degree + edge_counts[batch[-1]]]
        graph[nodes[batch]] = robust_prune(
            points, nodes[batch], batch_candidates, degree, alpha
        )
