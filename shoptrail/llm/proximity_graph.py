"""Vamana proximity graph (Subramanya et al., 2019) for one shard of vectors.

Nodes are inserted in batches. A greedy search finds candidate neighbours for each node, and robust
pruning drops a candidate if an already selected neighbour is much closer to it than the node is.
The remaining edges point in diverse directions. Search and pruning are vectorized over each batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from shoptrail.llm.texts import opens_run, positions_in_group

# The first nodes are the entry points of every search. Node order is random, so they are spread out.
NUM_ENTRY_NODES = 32
NO_NODE = -1

_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4


class GraphParams(NamedTuple):
    """Maximum out-degree, beam width during construction, and pruning relaxation factor."""

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2


def build_graph(vectors: np.ndarray, shape: GraphParams) -> np.ndarray:
    """Build adjacency lists for inner-product search, padded with ``NO_NODE``."""
    points = _scale_to_float32(vectors)
    directions = _normalize_vectors(vectors)
    prune = partial(_prune_edges, points, directions, shape)
    # Allocate twice the degree so that reverse edges only occasionally trigger pruning.
    edges = np.full((len(points), 2 * shape.degree), NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted,
            min(len(points), num_inserted + min(1 + num_inserted // 8, _BATCH_SIZE)),
        )
        candidates = _beam_search(
            points[:num_inserted], edges, directions[new_nodes], shape.build_beam
        )
        edges[new_nodes] = prune(new_nodes, candidates)
        _add_reverse_edges(edges, new_nodes, prune)
        num_inserted += len(new_nodes)
    return prune(np.arange(len(points)), edges)[:, : shape.degree]


def search_graph(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return each query's approximate top ``beam`` nodes by inner product, padded with ``NO_NODE``."""
    points = _scale_to_float32(vectors)
    queries = _normalize_vectors(queries)
    batches = np.split(queries, range(_BATCH_SIZE, len(queries), _BATCH_SIZE))
    return np.vstack([_beam_search(points, edges, batch, beam) for batch in batches])


def _scale_to_float32(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float32, scaling and clipping them so that outliers do not overflow."""
    median_magnitude = np.median(np.abs(vectors).max(axis=1))
    return (vectors / median_magnitude).clip(-1e30, 1e30).astype(np.float32)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Expand the best unexpanded nodes in each query's beam until none remain."""
    num_queries = len(queries)
    nodes = np.full((num_queries, beam_width), NO_NODE, np.int32)
    scores = np.full((num_queries, beam_width), -np.inf, np.float32)
    is_unexpanded = np.zeros((num_queries, beam_width), bool)
    # The extra last column is the one indexed by NO_NODE.
    is_unvisited = np.ones((num_queries, len(points) + 1), bool)
    is_unvisited[:, NO_NODE] = False

    active = np.arange(num_queries)
    entry_nodes = np.arange(
        len(points) if len(points) <= beam_width else min(len(points), NUM_ENTRY_NODES)
    )
    neighbour_lists = [np.tile(entry_nodes.astype(np.int32), (num_queries, 1))]
    while len(active):
        unvisited_masks = []
        for neighbours in neighbour_lists:
            unvisited_masks.append(is_unvisited[active[:, None], neighbours])
            is_unvisited[active[:, None], neighbours] = False
        candidates = _compact_left(
            np.hstack(neighbour_lists), np.hstack(unvisited_masks)
        )
        candidate_scores = np.matmul(
            points.take(candidates, axis=0), queries[active, :, None]
        )[:, :, 0]
        candidate_scores[candidates == NO_NODE] = -np.inf

        merged_scores = np.hstack([scores[active], candidate_scores])
        top_idx = np.argsort(-merged_scores, axis=1)[:, :beam_width]
        top_idx += np.arange(len(active))[:, None] * merged_scores.shape[1]
        scores[active] = merged_scores.take(top_idx)
        nodes[active] = np.hstack([nodes[active], candidates]).take(top_idx)
        is_unexpanded[active] = np.hstack(
            [is_unexpanded[active], candidates != NO_NODE]
        ).take(top_idx)

        active = active[is_unexpanded[active].any(axis=1)]
        neighbour_lists = []
        for _ in range(_EXPANDED_PER_STEP):
            beam_idx = is_unexpanded[active].argmax(axis=1)
            is_unexpanded[active, beam_idx] = False
            neighbour_lists.append(edges[nodes[active, beam_idx]])
    return nodes


def _compact_left(nodes: np.ndarray, mask: np.ndarray) -> np.ndarray:
    counts = mask.sum(axis=1)
    packed = np.full((len(nodes), counts.max(initial=0)), NO_NODE, np.int32)
    packed[np.arange(packed.shape[1]) < counts[:, None]] = nodes[mask]
    return packed


def _prune_edges(
    points: np.ndarray,
    directions: np.ndarray,
    shape: GraphParams,
    nodes: np.ndarray,
    proposed: np.ndarray,
) -> np.ndarray:
    """Return pruned adjacency lists. Ranking uses inner products; distances use unit vectors."""
    pruned_edges = np.full((len(nodes), 2 * shape.degree), NO_NODE, np.int32)
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        node_directions = directions[nodes[batch]]
        scores = np.matmul(points[proposed[batch]], node_directions[:, :, None])[
            :, :, 0
        ]
        ranked = np.take_along_axis(
            proposed[batch], np.argsort(-scores, axis=1), axis=1
        )
        selected = _select_diverse_neighbours(
            ranked, directions[ranked] - node_directions[:, None], shape
        )
        pruned_edges[batch, : selected.shape[1]] = selected
    return pruned_edges


def _select_diverse_neighbours(
    proposed: np.ndarray, offsets: np.ndarray, shape: GraphParams
) -> np.ndarray:
    """Select candidates in order, skipping any ``alpha`` times closer to a selected one than to the node.

    A strict pass (alpha = 1) runs first, so that edges leaving a dense cluster are selected before
    the degree limit is reached.
    """
    gram = offsets @ offsets.transpose(0, 2, 1)
    sq_dist_to_node = np.einsum("ijj->ij", gram)
    is_selected = np.zeros(proposed.shape, bool)
    free_slots = np.full(len(proposed), shape.degree)
    sq_dist_to_selected = np.where(proposed == NO_NODE, -np.inf, np.inf).astype(
        np.float32
    )
    for alpha_sq in (1, shape.alpha**2):
        for rank in range(proposed.shape[1]):
            is_diverse = (
                alpha_sq * sq_dist_to_selected[:, rank] >= sq_dist_to_node[:, rank]
            )
            rows = np.flatnonzero(is_diverse & (free_slots > 0) & ~is_selected[:, rank])
            is_selected[rows, rank] = True
            free_slots[rows] -= 1
            sq_dist = (
                sq_dist_to_node[rows]
                + sq_dist_to_node[rows, rank, None]
                - 2 * gram[rows, rank]
            )
            sq_dist_to_selected[rows] = np.minimum(sq_dist_to_selected[rows], sq_dist)
    return _compact_left(proposed, is_selected)


def _add_reverse_edges(
    edges: np.ndarray, new_nodes: np.ndarray, prune: Callable
) -> None:
    """Add edges back to ``new_nodes`` from their neighbours, pruning adjacency lists that overflow."""
    source_idx, slot = np.nonzero(edges[new_nodes] != NO_NODE)
    order = np.argsort(edges[new_nodes[source_idx], slot], kind="stable")
    targets = edges[new_nodes[source_idx], slot][order]
    sources = new_nodes[source_idx][order]
    while len(targets):
        bounds = np.append(np.flatnonzero(opens_run(targets)), len(targets))
        slot = (edges[targets] != NO_NODE).sum(axis=1) + positions_in_group(bounds)
        fits = slot < edges.shape[1]
        edges[targets[fits], slot[fits]] = sources[fits]
        targets, sources = targets[~fits], sources[~fits]
        full_nodes = np.unique(targets)
        edges[full_nodes] = prune(full_nodes, edges[full_nodes])
