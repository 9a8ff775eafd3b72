"""Build and search a robust-pruned proximity graph over one shard of unit vectors.

Implements the flat graph of Subramanya et al. ("DiskANN", 2019), built in batches of increasing
size to vectorize the searches. In a shard of ``n`` vectors, index ``n`` is the padding sentinel.
"""

import numpy as np

DEGREE = 24

# Prune an edge if an already selected neighbour is closer to its target by this factor.
_ALPHA = 1.2
_BUILD_BEAM_WIDTH = 32
_N_BATCH_NEIGHBOURS = 4
_BATCH_SIZE = 256


def _append_zero_vector(vectors: np.ndarray) -> np.ndarray:
    return np.vstack([vectors, np.zeros_like(vectors[:1])]).astype(np.float32)


def _batches(items: np.ndarray) -> list[np.ndarray]:
    return np.array_split(items, len(items) // _BATCH_SIZE + 1)


def find_medoids(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the indices of approximate cluster medoids, used as search entry points."""
    pivots = vectors[:: max(len(vectors) // n_clusters, 1)]
    centroids = np.zeros_like(pivots)
    np.add.at(centroids, (vectors @ pivots.T).argmax(axis=1), vectors)
    return np.unique((centroids @ vectors.T).argmax(axis=1))


def _greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Find each query's ``beam`` approximate nearest neighbours using best-first search."""
    sentinel = len(vectors) - 1
    active = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors)), bool)
    seen[:, sentinel] = True
    expanded = seen.copy()
    nodes = np.full((len(queries), beam), sentinel)
    cosines = np.full(nodes.shape, -np.inf, np.float32)
    while len(active):
        rows = active[:, None]
        candidates = np.where(seen[rows, candidates], sentinel, candidates)
        seen[rows, candidates] = True
        scores = (vectors.take(candidates, axis=0) @ queries[active, :, None])[..., 0]
        merged = np.hstack(
            [cosines[active], np.where(candidates == sentinel, -np.inf, scores)]
        )
        best = np.arange(len(active))[:, None], np.argsort(-merged)[:, :beam]
        nodes[active], cosines[active] = (
            np.hstack([nodes[active], candidates])[best],
            merged[best],
        )

        is_open = ~expanded[rows, nodes[active]]
        has_open = is_open.any(axis=1)
        active, nearest = (
            active[has_open],
            nodes[active, is_open.argmax(axis=1)][has_open],
        )
        expanded[active, nearest] = True
        candidates = graph[nearest]
    return nodes


def _robust_prune(
    vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Select each point's nearest candidates, pruning those dominated by a closer neighbour."""
    sentinel = len(vectors) - 1
    rows = np.arange(len(points))
    candidate_vecs = vectors[candidates]
    # For unit vectors, one minus the cosine is half the squared distance.
    distance = np.maximum(1 - (candidate_vecs @ vectors[points, :, None])[..., 0], 0)
    distance[(candidates == sentinel) | (candidates == points[:, None])] = np.inf
    threshold = _ALPHA**2 * (
        1 - candidate_vecs @ np.ascontiguousarray(candidate_vecs.mT)
    )
    selected = np.empty((len(points), DEGREE), np.intp)
    for slot in range(DEGREE):
        best = distance.argmin(axis=1)
        selected[:, slot] = np.where(
            np.isinf(distance[rows, best]), sentinel, candidates[rows, best]
        )
        distance[
            (threshold[rows, best] <= distance)
            | (candidates == selected[:, slot, None])
        ] = np.inf
    return selected


def build_adjacency(
    n_rows: int, sources: np.ndarray, targets: np.ndarray, sentinel: int
) -> np.ndarray:
    """Convert an edge list to one row of targets per source, padded with ``sentinel``."""
    order = np.argsort(sources, kind="stable")
    sources, targets = sources[order], targets[order]
    slots = np.arange(len(sources)) - np.searchsorted(sources, sources)
    graph = np.full((n_rows, slots.max(initial=0) + 1), sentinel)
    graph[sources, slots] = targets
    return graph


def build_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Build each node's out-neighbours in batches: search, prune, then add reverse edges."""
    size = len(unit_vectors)
    vectors = _append_zero_vector(unit_vectors)
    entry_points = find_medoids(unit_vectors, DEGREE)
    graph = np.full((size + 1, DEGREE), size)
    order = np.append(entry_points, np.random.default_rng(0).permutation(size))
    offset = 0
    while offset < len(order):
        batch_size = min(offset // 2 + len(entry_points), _BATCH_SIZE)
        batch = np.unique(order[offset : offset + batch_size])
        offset = offset + batch_size
        starts = np.tile(entry_points, (len(batch), 1))
        nearest = _greedy_search(
            vectors, graph, vectors[batch], starts, _BUILD_BEAM_WIDTH
        )
        # The batch is not in the graph yet, so search alone would miss near-duplicates within it.
        in_batch = batch[
            np.argsort(-vectors[batch] @ vectors[batch].T)[:, :_N_BATCH_NEIGHBOURS]
        ]
        graph[batch] = _robust_prune(
            vectors, batch, np.hstack([graph[batch], nearest, in_batch])
        )

        slot, source = (graph[batch].T < size).nonzero()
        incoming = build_adjacency(
            size, graph[batch[source], slot], batch[source], size
        )[:, :DEGREE]
        for points in _batches(np.flatnonzero(incoming[:, 0] < size)):
            candidates = np.hstack([graph[points], incoming[points]])
            graph[points] = _robust_prune(vectors, points, candidates)
    return graph[:size]


class RangeSearch:
    """Find graph nodes that meet a cosine similarity threshold for each query."""

    def __init__(self, unit_vectors: np.ndarray, graph: np.ndarray, beam: int):
        self._vectors = _append_zero_vector(unit_vectors)
        self._graph = graph
        self._beam = beam
        self._entries = find_medoids(unit_vectors, beam)
        self._adjoins = np.zeros((len(graph), len(graph)), bool)
        self._adjoins[np.arange(len(graph))[:, None], graph] = True
        self._adjoins |= self._adjoins.T

    def __call__(
        self, queries: np.ndarray, seed_nodes: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, node) index pairs. ``seed_nodes`` holds extra entry points per query.

        Runs a greedy search from the medoids, then expands breadth-first along all edges of the
        matching nodes until no new matches are found, so the beam width does not cap the results.
        """
        queries = queries.astype(np.float32)
        vectors = self._vectors
        starts = np.hstack([np.tile(self._entries, (len(queries), 1)), seed_nodes])
        nearest = _greedy_search(vectors, self._graph, queries, starts, self._beam)
        matches = np.zeros((len(queries), len(vectors)), bool)
        in_range = (vectors[nearest] @ queries[..., None])[..., 0] >= min_cosine
        matches[np.arange(len(queries))[:, None], nearest] = in_range
        rows, frontier = np.arange(len(queries)), matches
        while (is_active := frontier.any(axis=1)).any():
            rows = rows[is_active]
            frontier = frontier[is_active]
            nodes = frontier.any(axis=0)
            reached = np.matmul(
                frontier[:, nodes], self._adjoins[nodes], dtype=np.float32
            )
            frontier = (reached > 0) & ~matches[rows]
            nodes = frontier.any(axis=0)
            frontier[:, nodes] &= queries[rows] @ vectors[nodes].T >= min_cosine
            matches[rows] |= frontier
        return matches[:, :-1].nonzero()
