"""Hierarchical navigable small world (HNSW) graph for a single shard (Malkov and Yashunin, 2016).

Nodes are unit vectors in random order, and each layer contains a prefix of the nodes of the layer
below. A layer is stored as an adjacency array with one row of neighbours per node, padded with `NO_NODE`.
Queries are searched in batches, so that each step takes only a few vectorized operations.
"""

from collections.abc import Iterator

import numpy as np

from citeloom.llm.arrays import find_run_starts

NO_NODE = -1

# Unvisited beam nodes expanded per search step, and reverse links added to a node per pruning round.
VISITS_PER_STEP = 4
LINKS_PER_PRUNE_BATCH = 8

# Number of nodes whose neighbours are selected in one batch.
NODES_PER_BATCH = 256

# Limit on the total number of vector components in a query batch.
COMPONENTS_PER_QUERY_BATCH = 1 << 14

# Vector components fetched and compared per block, sized so that the block stays in the CPU cache.
COMPONENTS_PER_CACHE_BLOCK = 1 << 16

# A beam entry bit-packs a distance, a node id and a visited flag, so that a single sort orders all three.
# This sentinel sorts after every other entry, decodes to `NO_NODE` and has its visited flag set.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def allocate_layers(n_nodes: int, degree: int) -> list[np.ndarray]:
    """Allocate empty graph layers, base layer first. The base layer has all nodes and twice the degree."""
    layers = [np.full((n_nodes, 2 * degree), NO_NODE, np.int32)]
    while (n_nodes := n_nodes // degree) > 1:
        layers.append(np.full((n_nodes, degree), NO_NODE, np.int32))
    return layers


def build_layers(vectors: np.ndarray, degree: int, beam: int) -> list[np.ndarray]:
    """Build each layer by linking every node bidirectionally to a diverse subset of its `beam` nearest predecessors.

    Shard size is bounded, so brute-force matrix products find the candidates faster than searching the partial graph.
    """
    layers = allocate_layers(len(vectors), degree)
    for links in layers:
        nodes = np.arange(len(links))
        for batch in np.split(nodes, nodes[NODES_PER_BATCH::NODES_PER_BATCH]):
            links[batch, :degree] = _select_diverse_neighbours(
                vectors, batch, _nearest_predecessors(vectors, batch, beam), degree
            )
        _add_reverse_links(vectors, links)
    return layers


def search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the `beam` approximate nearest neighbours of each query, nearest first."""
    results = []
    for query_batch in np.array_split(
        queries, -(-len(queries) // _query_batch_size(vectors))
    ):
        nearest = np.zeros((len(query_batch), 1), np.int32)
        for links in reversed(layers):
            nearest = _search_layer(
                vectors,
                links,
                query_batch,
                nearest[:, 0],
                beam if links is layers[0] else 1,
            )
        results.append(nearest)
    return np.concatenate(results)


def iter_vector_batches(
    vectors: np.ndarray, nodes: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of `nodes` with their vectors, in cache-sized blocks."""
    n_rows = max(
        COMPONENTS_PER_CACHE_BLOCK // max(nodes.shape[1] * vectors.shape[1], 1), 1
    )
    for start in range(0, len(nodes), n_rows):
        rows = slice(start, start + n_rows)
        yield rows, vectors.take(nodes[rows], axis=0)


def _query_batch_size(vectors: np.ndarray) -> int:
    return int(np.clip(COMPONENTS_PER_QUERY_BATCH // vectors.shape[1], 1, 256))


def _compute_similarity(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    scores = np.empty(nodes.shape, np.float32)
    for rows, node_vectors in iter_vector_batches(vectors, nodes):
        np.matmul(node_vectors, queries[rows, :, None], out=scores[rows, :, None])
    scores[nodes == NO_NODE] = -np.inf
    return scores


def _encode_entries(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Pack each query's row of nodes into unvisited beam entries. Positive floats sort like their bit patterns."""
    distances = (
        (2 - _compute_similarity(vectors, nodes, queries))
        .view(np.int32)
        .astype(np.int64)
    )
    return np.where(nodes == NO_NODE, _EMPTY_ENTRY, distances << 32 | nodes << 1)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Beam-search one layer: keep each query's top `beam` nodes and expand the best unvisited ones until none remain."""
    beams = np.full((len(queries), beam), _EMPTY_ENTRY)
    beams[:, :1] = _encode_entries(vectors, entry_points[:, None], queries)
    # The extra last column is the one indexed by NO_NODE.
    unseen = np.ones((len(queries), len(links) + 1), bool)
    active = np.arange(len(queries))
    unseen[:, NO_NODE] = unseen[active, entry_points] = False
    while len(active):
        active_beams = beams[active]
        unvisited = active_beams & 1 == 0
        to_visit = unvisited & (
            unvisited.cumsum(axis=1, dtype=np.int32) <= VISITS_PER_STEP
        )
        query_ids = active.repeat(to_visit.sum(axis=1))
        new_nodes = _visit_new_neighbours(
            unseen,
            active,
            query_ids,
            links.take(_decode_node_ids(active_beams[to_visit]), axis=0),
        )
        merged = np.hstack(
            [
                active_beams | to_visit,
                _encode_entries(vectors, new_nodes, queries[active]),
            ]
        )
        merged.sort(axis=1)
        beams[active] = merged[:, :beam]
        active = active[~(merged[:, :beam] & 1).all(axis=1)]
    return _decode_node_ids(beams)


def _visit_new_neighbours(
    unseen: np.ndarray,
    active: np.ndarray,
    query_ids: np.ndarray,
    neighbours: np.ndarray,
) -> np.ndarray:
    """Return a row of deduplicated, previously unseen neighbours for each active query, and mark them as seen."""
    unseen_flat = unseen.ravel()
    width = unseen.shape[1]
    flat_indices = (query_ids[:, None] * width + neighbours).ravel()
    flat_indices = np.sort(flat_indices.compress(unseen_flat.take(flat_indices)))
    flat_indices = flat_indices.take(find_run_starts(flat_indices))
    unseen_flat[flat_indices] = False
    n_new = np.diff(
        np.searchsorted(flat_indices, active * width), append=len(flat_indices)
    )
    new_nodes = np.full((len(active), n_new.max()), NO_NODE, np.int32)
    new_nodes[np.arange(new_nodes.shape[1]) < n_new[:, None]] = flat_indices - (
        active * width
    ).repeat(n_new)
    return new_nodes


def _nearest_predecessors(vectors: np.ndarray, batch: np.ndarray, k: int) -> np.ndarray:
    """Return the `k` nearest earlier nodes for each node in a contiguous batch, padded with `NO_NODE`."""
    scores = np.full((len(batch), max(batch[-1], k)), -np.inf, np.float32)
    scores[:, : batch[-1]] = vectors[batch] @ vectors[: batch[-1]].T
    scores[:, batch[0] :][
        np.arange(batch[0], scores.shape[1]) >= batch[:, None]
    ] = -np.inf
    nearest = np.argpartition(scores, -k, axis=1)[:, -k:].astype(np.int32)
    return np.where(nearest < batch[:, None], nearest, NO_NODE)


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select each node's neighbours. Candidates closer to a selected neighbour than to the node are ranked last."""
    scores = _compute_similarity(vectors, candidates, vectors[nodes])
    order = np.argsort(-scores, axis=1)
    candidates = np.take_along_axis(candidates, order, 1)
    scores = np.take_along_axis(scores, order, 1)
    n_candidates = candidates.shape[1]
    dominates = np.empty((len(nodes), n_candidates, n_candidates), bool)
    for rows, candidate_vectors in iter_vector_batches(vectors, candidates):
        np.greater(
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy(),
            scores[rows, None, :],
            out=dominates[rows],
        )
    dominates &= ~np.tri(n_candidates, dtype=bool)
    pruned = candidates == NO_NODE
    for rank in range(n_candidates - 1):
        pruned |= dominates[:, rank] & ~pruned[:, rank, None]
    return np.take_along_axis(
        candidates, np.argsort(pruned, axis=1, kind="stable")[:, :degree], 1
    )


def _add_reverse_links(vectors: np.ndarray, links: np.ndarray) -> None:
    """Add the reverse of every link in place, pruning neighbour lists that exceed the maximum degree."""
    max_degree = links.shape[1]
    sources, columns = np.nonzero(links != NO_NODE)
    targets = links[sources, columns]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    group_starts = find_run_starts(targets)
    rank_in_group = np.arange(len(targets)) - np.repeat(
        group_starts, np.diff(group_starts, append=len(targets))
    )
    batch_ids, slots = np.divmod(rank_in_group, LINKS_PER_PRUNE_BATCH)
    for in_batch in (batch_ids == batch_id for batch_id in np.unique(batch_ids)):
        nodes, rows = np.unique(targets[in_batch], return_inverse=True)
        new_links = np.full((len(nodes), LINKS_PER_PRUNE_BATCH), NO_NODE, np.int32)
        new_links[rows, slots[in_batch]] = sources[in_batch]
        candidates = -np.sort(-np.hstack([links[nodes], new_links]), axis=1)
        needs_pruning = candidates[:, max_degree] != NO_NODE
        links[nodes] = candidates[:, :max_degree]
        links[nodes[needs_pruning]] = _select_diverse_neighbours(
            vectors, nodes[needs_pruning], candidates[needs_pruning], max_degree
        )
