"""Build and range-search a flat proximity graph over the unit vectors of one shard.

The graph is Vamana (Subramanya et al., "DiskANN", 2019), built in batches so that searches are
vectorized across many points. Range search moves greedily towards a query and then expands through
all nodes in range (Manohar et al., "Range Retrieval with Graph-Based Indices", 2025).

Adjacency lists are stored as the rows of a matrix, padded with -1.
"""

import numpy as np

from feedloom.llm.arrays import (
    lengths_to_offsets,
    positions_in_segments,
    concat_ranges,
    find_segment_offsets,
)
from feedloom.llm.batches import bounded_slices

_NUM_MEDOIDS = 8
_QUERIES_PER_BATCH = 512
_PAIRS_PER_BATCH = 1 << 14
_EDGES_PER_BATCH = 1 << 19


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the medoids of a few clusters, so that no dense region holds every entry point."""
    best_scores = np.full(len(points), -np.inf)
    labels = np.zeros(len(points), np.int64)
    for label in range(_NUM_MEDOIDS):
        scores = points @ points[best_scores.argmin()]
        labels[scores > best_scores] = label
        best_scores = np.maximum(best_scores, scores)
    clusters = (np.flatnonzero(labels == label) for label in np.unique(labels))
    return np.array(
        [rows[(points[rows] @ points[rows].sum(axis=0)).argmax()] for rows in clusters]
    )


def adjacency_matrix(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Convert edges to padded adjacency lists, preserving the input order within each list."""
    order = np.argsort(sources, kind="stable")
    columns = positions_in_segments(find_segment_offsets(sources[order]))
    graph = np.full((n_nodes, columns.max(initial=0) + 1), -1)
    graph[sources[order], columns] = targets[order]
    return graph


def _similarities(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each query to its row of `nodes`, or -inf for padding."""
    scores = (points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
    return np.where(nodes >= 0, scores, -np.inf)


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the `beam` nearest nodes found for each query by best-first beam search."""
    nodes = np.full((len(queries), max(beam, entry_points.shape[-1])), -1)
    nodes[:, : entry_points.shape[-1]] = entry_points
    scores = _similarities(points, nodes, queries)
    frontier_scores, active, result = (
        scores.copy(),
        np.arange(len(queries)),
        nodes.copy(),
    )
    unvisited = np.ones((len(queries), len(points) + 1), bool)
    unvisited[active[:, None], nodes] = False
    while len(active):
        rows = np.arange(len(active))
        best = frontier_scores.argmax(axis=1)
        frontier_scores[rows, best] = -np.inf
        neighbours = graph[nodes[rows, best]]
        neighbours = np.where(unvisited[active[:, None], neighbours], neighbours, -1)
        unvisited[active[:, None], neighbours] = False
        neighbour_scores = _similarities(points, neighbours, queries[active])
        merged = np.hstack([nodes, neighbours]), np.hstack([scores, neighbour_scores])
        top_indices = np.argsort(-merged[1], axis=1)[:, : result.shape[1]]
        top_indices += rows[:, None] * merged[1].shape[1]
        nodes, scores = (values.take(top_indices) for values in merged)
        frontier_scores = np.hstack([frontier_scores, neighbour_scores]).take(
            top_indices
        )
        result[active] = nodes
        has_frontier = frontier_scores.max(axis=1) > -np.inf
        active, nodes, scores, frontier_scores = (
            v[has_frontier] for v in (active, nodes, scores, frontier_scores)
        )
    return result


def robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Build each source node's new adjacency list from its row of `candidates`.

    Candidates are considered nearest first. One is pruned if an already selected neighbour is
    `alpha` times closer to it than the source is, because search reaches it through that neighbour.
    """
    scores = _similarities(points, candidates, points[sources])
    order = np.argsort(-scores, axis=1)
    candidates, scores = (
        np.take_along_axis(values, order, 1) for values in (candidates, scores)
    )
    vectors = points.take(candidates, axis=0)
    # On the unit sphere, 1 - cosine is half the squared distance.
    not_occluded = (
        alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1).copy())
        > 1 - scores[:, None, :]
    )
    keep_mask = candidates >= 0
    for column in range(candidates.shape[1] - 1):
        keep_mask[:, column + 1 :] &= (
            not_occluded[:, column, column + 1 :] | ~keep_mask[:, column, None]
        )
    ranks = keep_mask.cumsum(axis=1) - 1
    rows, columns = np.nonzero(keep_mask & (ranks < degree))
    adjacency = np.full((len(sources), degree), -1)
    adjacency[rows, ranks[rows, columns]] = candidates[rows, columns]
    return adjacency


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Build the graph in growing batches: search, prune, add reverse edges, and prune again."""
    points = points.astype(np.float32)
    entry_points = find_medoids(points)
    graph = np.full((len(points), degree), -1)
    entry_candidates = np.where(entry_points[:, None] == entry_points, -1, entry_points)
    graph[entry_points] = robust_prune(
        points, entry_points, entry_candidates, degree, alpha
    )
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(points)), entry_points)
    )
    while len(pending):
        batch_size = min(len(points) - len(pending), _QUERIES_PER_BATCH)
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        candidates = greedy_search(points, graph, points[batch], entry_points, beam)
        graph[batch] = adjacency = robust_prune(
            points, batch, candidates, degree, alpha
        )

        columns, rows = np.nonzero(adjacency.T >= 0)
        targets, inverse = np.unique(adjacency[rows, columns], return_inverse=True)
        reverse_edges = adjacency_matrix(len(targets), inverse, batch[rows])[:, :degree]
        target_candidates = np.hstack([graph[targets], reverse_edges])
        graph[targets] = robust_prune(points, targets, target_candidates, degree, alpha)
    return graph


def _cosines(
    queries: np.ndarray, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(rows))
    for start in range(0, len(rows), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        cosines[batch] = np.einsum(
            "ij,ij->i", queries[rows[batch]], points[nodes[batch]]
        )
    return cosines


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    query_nodes: np.ndarray,
    threshold: float,
    beam: int,
) -> np.ndarray:
    """Return a query-by-node mask of the nodes found with cosine similarity >= `threshold`.

    Each query starts with a greedy search from the medoids. The search then expands from the
    nearest nodes found, and from the query's own node if it has one, following edges in both
    directions as long as they lead to nodes in range. The threshold check uses double precision.
    """
    sources, columns = np.nonzero(graph >= 0)
    endpoints = np.array([sources, graph[sources, columns]])
    edges = np.unique(endpoints.ravel() * len(points) + endpoints[::-1].ravel())
    degrees = np.bincount(edges // len(points), minlength=len(points))
    edge_offsets = lengths_to_offsets(degrees)
    neighbours = edges % len(points)
    points_f32 = points.astype(np.float32)
    entry_points = find_medoids(points)

    matches = np.zeros((len(queries), len(points)), bool)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        nearest = greedy_search(
            points_f32, graph, queries[batch].astype(np.float32), entry_points, beam
        )
        discovered = np.zeros((len(nearest), len(points) + 1), bool)
        np.put_along_axis(
            discovered, np.column_stack([nearest, query_nodes[batch]]), True, axis=1
        )
        visited = np.zeros_like(discovered)
        visited[:, -1] = True
        while len(frontier := np.flatnonzero(discovered > visited)):
            visited |= discovered
            rows, nodes = np.divmod(frontier, discovered.shape[1])
            in_range = _cosines(queries[batch], points, rows, nodes) >= threshold
            rows, nodes = rows[in_range], nodes[in_range]
            matches[start + rows, nodes] = True
            for chunk in bounded_slices(degrees[nodes], _EDGES_PER_BATCH):
                counts = degrees[nodes[chunk]]
                next_nodes = neighbours[
                    concat_ranges(edge_offsets[nodes[chunk]], counts)
                ]
                discovered[rows[chunk].repeat(counts), next_nodes] = True
    return matches
