"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard of unit vectors.

The vectors arrive in random order, so each layer is simply a prefix of the layer below. Inserts and
searches run in batches of a few hundred.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillwright.llm.arrays import concat_ranges, find_runs, slice_by_weight
from tillwright.llm.vectors import rowwise_inner_products

INSERT_BATCH_SIZE = 256

_NO_NEIGHBOUR = -1
_STEPS_PER_BATCH = 32_768


@dataclass(frozen=True)
class HnswGraph:
    """The indexed ``vectors`` and each layer's adjacency lists, top layer first, padded with -1."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def entry_points(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        """Find each query's entry point by greedy descent through ``layers``."""
        entry_nodes = np.zeros(len(queries), np.int32)
        for adjacency in layers:
            entry_nodes = self.search(queries, adjacency, entry_nodes, 1)[0][:, 0]
        return entry_nodes

    def search(
        self,
        queries: np.ndarray,
        adjacency: np.ndarray,
        entry_nodes: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search on one layer and return each query's top ``beam`` nodes and similarities, best first."""
        nodes = np.full((len(queries), beam), _NO_NEIGHBOUR, np.int32)
        similarities = np.full((len(queries), beam), -np.inf, np.float32)
        nodes[:, 0], similarities[:, 0] = entry_nodes, rowwise_inner_products(
            queries, self.vectors[entry_nodes]
        )
        is_unexpanded = nodes != _NO_NEIGHBOUR
        visited = _init_visited(len(queries), len(adjacency))
        visited[np.arange(len(queries)), entry_nodes] = True
        while len(active := is_unexpanded.any(axis=1).nonzero()[0]):
            best = is_unexpanded[active].argmax(axis=1)
            is_unexpanded[active, best] = False
            neighbours = adjacency[nodes[active, best]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            new_similarities = np.where(
                is_new,
                _cosine_similarities(queries[active], self.vectors, neighbours),
                -np.inf,
            )
            updates = (
                (similarities, new_similarities),
                (nodes, neighbours),
                (is_unexpanded, is_new),
            )
            merged = _top_k(
                beam, *(np.hstack([current[active], new]) for current, new in updates)
            )
            similarities[active], nodes[active], is_unexpanded[active] = merged
        return nodes, similarities

    def within(
        self, queries: np.ndarray, min_similarity: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) pairs with a cosine similarity of at least ``min_similarity``.

        The range search starts from the beam search results and expands through nodes that meet the threshold.
        """
        adjacency = self.layers[-1]
        nodes, similarities = self.search(
            queries, adjacency, self.entry_points(queries, self.layers[:-1]), beam
        )
        visited = _init_visited(len(queries), len(adjacency))
        visited[np.arange(len(queries))[:, None], nodes] = True
        offsets, neighbours = self._links_either_way
        degrees = np.diff(offsets)
        frontiers = [
            (
                (similarities >= min_similarity).nonzero()[0],
                nodes[similarities >= min_similarity],
            )
        ]
        while frontiers:
            frontier_queries, frontier_nodes = frontiers.pop()
            for chunk in slice_by_weight(degrees[frontier_nodes], _STEPS_PER_BATCH):
                query_ids, node_ids = frontier_queries[chunk], frontier_nodes[chunk]
                yield query_ids, node_ids
                query_ids, node_ids = (
                    query_ids.repeat(degrees[node_ids]),
                    neighbours[concat_ranges(offsets[node_ids], degrees[node_ids])],
                )
                query_ids, node_ids = _distinct_pairs(
                    *(
                        ids[~visited[query_ids, node_ids]]
                        for ids in (query_ids, node_ids)
                    )
                )
                visited[query_ids, node_ids] = True
                in_range = (
                    rowwise_inner_products(queries[query_ids], self.vectors[node_ids])
                    >= min_similarity
                )
                frontiers.append((query_ids[in_range], node_ids[in_range]))

    @cached_property
    def _links_either_way(self) -> tuple[np.ndarray, np.ndarray]:
        """The base layer as an undirected graph in CSR format: row offsets and a flat array of neighbours.

        Reverse edges are needed because many near-duplicates can link to one vector, which links back to only a few.
        """
        sources, slots = (self.layers[-1] != _NO_NEIGHBOUR).nonzero()
        targets = self.layers[-1][sources, slots]
        nodes, neighbours = _distinct_pairs(
            np.append(sources, targets), np.append(targets, sources)
        )
        return np.searchsorted(nodes, np.arange(len(self.vectors) + 1)), neighbours


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
    """Build an HNSW graph with up to ``degree`` neighbours per node, or twice as many in the base layer."""
    graph = HnswGraph(vectors.astype(np.float32), [])
    layer_sizes = [len(vectors)]
    while layer_sizes[-1] > degree:
        layer_sizes.append(layer_sizes[-1] // degree)
    for size in reversed(layer_sizes):
        adjacency = np.full(
            (size, degree * (2 if size == len(vectors) else 1)), _NO_NEIGHBOUR, np.int32
        )
        n_inserted = 1
        while n_inserted < size:
            batch = np.arange(
                n_inserted,
                min(size, 2 * n_inserted, n_inserted + INSERT_BATCH_SIZE),
                dtype=np.int32,
            )
            adjacency[batch, :degree] = _select_diverse_neighbours(
                graph.vectors, *_find_candidates(graph, adjacency, batch, beam), degree
            )
            _add_reverse_links(graph.vectors, adjacency, batch)
            n_inserted += len(batch)
        graph.layers.append(adjacency)
    return graph


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(a << 32 | b)
    return np.divmod(pairs[find_runs(pairs)[0]], 2**32)


def _init_visited(n_queries: int, n_nodes: int) -> np.ndarray:
    visited = np.zeros((n_queries, n_nodes + 1), bool)
    visited[:, _NO_NEIGHBOUR] = True
    return visited


def _cosine_similarities(
    queries: np.ndarray, vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def _top_k(k: int, scores: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Return each row's top ``k`` scores in descending order, with the corresponding elements of ``arrays``."""
    flat_indices = (
        np.argsort(-scores, axis=1, kind="stable")[:, :k]
        + np.arange(len(scores))[:, None] * scores.shape[1]
    )
    return [values.take(flat_indices) for values in (scores, *arrays)]


def _find_candidates(
    graph: HnswGraph, adjacency: np.ndarray, batch: np.ndarray, beam: int
) -> list[np.ndarray]:
    """Find each new node's nearest neighbours among the nodes already in the graph or earlier in its batch."""
    queries = graph.vectors[batch]
    entry_nodes = graph.entry_points(queries, graph.layers)
    nodes, similarities = graph.search(
        queries, adjacency, np.where(entry_nodes < batch[0], entry_nodes, 0), beam
    )
    is_earlier = np.tri(len(batch), k=-1, dtype=bool)
    batch_nodes = np.where(is_earlier, batch, _NO_NEIGHBOUR)
    batch_similarities = np.where(is_earlier, queries @ queries.T, -np.inf)
    return _top_k(
        beam,
        np.hstack([similarities, batch_similarities]),
        np.hstack([nodes, batch_nodes]),
    )


def _select_diverse_neighbours(
    vectors: np.ndarray, similarities: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select up to ``k`` candidates that are at least as close to the node as to any neighbour already selected.

    Candidates must be sorted by descending similarity.
    """
    candidate_vectors = vectors.take(candidates, axis=0)
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        > similarities[:, None, :]
    )
    is_selected = candidates != _NO_NEIGHBOUR
    for rank in range(candidates.shape[1] - 1):
        is_selected[:, rank + 1 :] &= ~(
            is_selected[:, rank, None] & dominates[:, rank, rank + 1 :]
        )
    selected = _top_k(
        k, is_selected.astype(np.int8), np.where(is_selected, candidates, _NO_NEIGHBOUR)
    )[1]
    return np.pad(
        selected, ((0, 0), (0, k - selected.shape[1])), constant_values=_NO_NEIGHBOUR
    )


def _add_reverse_links(
    vectors: np.ndarray, adjacency: np.ndarray, batch: np.ndarray
) -> None:
    """Add reverse edges for the new nodes, then prune any adjacency list that exceeds the maximum degree."""
    sources, slots = (adjacency[batch] != _NO_NEIGHBOUR).nonzero()
    targets = adjacency[batch[sources], slots]
    order = np.argsort(targets, kind="stable")
    starts, sizes = find_runs(targets[order])
    incoming = np.full((len(starts), sizes.max()), _NO_NEIGHBOUR, np.int32)
    incoming[
        np.arange(len(starts)).repeat(sizes), concat_ranges(np.zeros_like(sizes), sizes)
    ] = batch[sources[order]]

    targets = targets[order[starts]]
    max_degree = adjacency.shape[1]
    neighbours = np.hstack([adjacency[targets], incoming])
    neighbours = _top_k(
        neighbours.shape[1], (neighbours != _NO_NEIGHBOUR).astype(np.int8), neighbours
    )[1]
    adjacency[targets] = neighbours[:, :max_degree]
    (to_prune,) = (neighbours[:, max_degree] != _NO_NEIGHBOUR).nonzero()
    for start in range(0, len(to_prune), INSERT_BATCH_SIZE):
        nodes = targets[to_prune[start : start + INSERT_BATCH_SIZE]]
        candidates = neighbours[to_prune[start : start + INSERT_BATCH_SIZE]]
        similarities = np.where(
            candidates != _NO_NEIGHBOUR,
            _cosine_similarities(vectors[nodes], vectors, candidates),
            -np.inf,
        )
        adjacency[nodes] = _select_diverse_neighbours(
            vectors, *_top_k(2 * max_degree, similarities, candidates), max_degree
        )
