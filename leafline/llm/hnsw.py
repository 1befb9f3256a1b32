"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Similarity is measured by inner product. Nodes are numbered by descending level, so each layer holds
a prefix of the node ids and node 0 is the entry point. Searches and insertions are batched so that
each traversal step takes only a few vectorized NumPy operations.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

# Number of top-scoring unexpanded nodes to expand per beam in each step.
_EXPANDED_PER_STEP = 8
# Approximate number of vector elements in a batch of searches.
_VECTOR_ELEMENTS_PER_BATCH = 1 << 14
# Number of vector elements gathered at a time, sized so that the copies fit in the CPU cache.
_VECTOR_ELEMENTS_IN_CACHE = 1 << 15


@dataclass(frozen=True)
class Graph:
    """HNSW graph. ``layers[level][node]`` lists a node's neighbours, padded with ``NO_NODE``."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, layer_sizes: np.ndarray, flat: np.ndarray
    ) -> "Graph":
        """Create a graph backed by views of a flat neighbour array.

        The bottom layer has twice the degree of the others.
        """
        weights = np.append(2 * layer_sizes[0], layer_sizes[1:])
        layers = np.split(flat, np.cumsum(weights)[:-1] * (len(flat) // weights.sum()))
        scaled = (vectors / np.abs(vectors).max()).astype(np.float32)
        return cls(
            scaled,
            [layer.reshape(size, -1) for layer, size in zip(layers, layer_sizes)],
        )

    @property
    def batch_size(self) -> int:
        """The number of searches or insertions to run per batch."""
        return max(16, min(256, _VECTOR_ELEMENTS_PER_BATCH // self.vectors.shape[1]))

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found per query, best first and padded with ``NO_NODE``."""
        queries = queries.astype(np.float32)
        nodes = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            nodes, _ = self._walk(level, queries, nodes[:, 0], 1 if level else beam)
        return nodes

    def insert_all(self, beam: int) -> None:
        """Insert all nodes in batches.

        Nodes in a batch share a top level, and each batch is small relative to the current graph.
        """
        n_inserted = 1
        for top_level in reversed(range(len(self.layers))):
            while n_inserted < (layer_size := len(self.layers[top_level])):
                count = min(
                    layer_size - n_inserted, self.batch_size, max(16, n_inserted // 2)
                )
                self._insert(
                    np.arange(n_inserted, n_inserted + count, dtype=np.int32),
                    top_level,
                    beam,
                )
                n_inserted += count

    def _insert(self, new_nodes: np.ndarray, top_level: int, beam: int) -> None:
        points = self.vectors[new_nodes]
        peer_scores = points @ points.T
        np.fill_diagonal(peer_scores, -np.inf)
        peers = np.where(peer_scores > -np.inf, new_nodes, NO_NODE)

        nodes = np.zeros((len(new_nodes), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            nodes, scores = self._walk(
                level, points, nodes[:, 0], 1 if level > top_level else beam
            )
            if level <= top_level:
                top_k = np.argsort(-np.hstack([scores, peer_scores]), axis=1)[:, :beam]
                candidates = np.take_along_axis(
                    np.hstack([nodes, peers]), top_k, axis=1
                )
                links = self.layers[level]
                selected = self._choose(
                    new_nodes, candidates, links.shape[1] // (1 if level else 2)
                )
                links[new_nodes, : selected.shape[1]] = selected
                self._link_back(links, new_nodes, selected)

    def _walk(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search on one layer until every node in each beam has been expanded."""
        links = self.layers[level]
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], scores[:, 0] = entry_points, np.einsum(
            "ij,ij->i", self.vectors[entry_points], queries
        )
        is_open = nodes != NO_NODE
        active = np.arange(len(queries))
        is_visited = np.zeros((len(queries), len(links) + 1), bool)
        is_visited[:, NO_NODE] = is_visited[active, entry_points] = True

        while active.size:
            rows = active[:, None]
            to_expand = np.argsort(~is_open[active], axis=1, kind="stable")[
                :, :_EXPANDED_PER_STEP
            ]
            neighbours = np.where(
                is_open[rows, to_expand, None], links[nodes[rows, to_expand]], NO_NODE
            )
            is_open[rows, to_expand] = False
            neighbours = np.sort(neighbours.reshape(len(active), -1), axis=1)
            is_new = ~is_visited[rows, neighbours]
            is_new[:, 1:] &= neighbours[:, 1:] != neighbours[:, :-1]

            query_ids = np.repeat(active, is_new.sum(axis=1))
            node_ids = neighbours[is_new]
            is_visited[query_ids, node_ids] = True
            neighbour_scores = np.full(neighbours.shape, -np.inf, np.float32)
            neighbour_scores[is_new] = _paired_dot_products(
                self.vectors, node_ids, queries, query_ids
            )
            neighbours[~is_new] = NO_NODE

            top_k = np.argsort(-np.hstack([scores[active], neighbour_scores]), axis=1)[
                :, :beam
            ]
            for state, new in (
                (nodes, neighbours),
                (scores, neighbour_scores),
                (is_open, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), top_k, axis=1
                )
            active = active[is_open[active].any(axis=1)]
        return nodes, scores

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to ``count`` neighbours for each node.

        Candidates closer to the node than to any previously selected neighbour take priority.
        """
        repeated_nodes = np.repeat(nodes, candidates.shape[1])
        scores = _paired_dot_products(
            self.vectors, candidates.ravel(), self.vectors, repeated_nodes
        )
        scores = scores.reshape(candidates.shape)
        scores[candidates == NO_NODE] = -np.inf
        order = np.argsort(-scores, axis=1)
        candidates, scores = (
            np.take_along_axis(arr, order, 1) for arr in (candidates, scores)
        )
        prunes = np.empty((*candidates.shape, candidates.shape[1]), bool)
        for rows in _cache_sized_slices(
            len(nodes), candidates.shape[1] * self.vectors.shape[1]
        ):
            points = self.vectors.take(candidates[rows], axis=0)
            prunes[rows] = points @ points.transpose(0, 2, 1) > scores[rows, None, :]

        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                prunes[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, kind="stable")[:, :count], 1
        )

    def _link_back(
        self, links: np.ndarray, new_nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse links and reselect neighbours for nodes that exceed the maximum degree."""
        degree = links.shape[1]
        is_mutual = (links[selected] == new_nodes[:, None, None]).any(axis=2)
        rows, cols = np.nonzero((selected != NO_NODE) & ~is_mutual)
        order = np.argsort(selected[rows, cols], kind="stable")
        sources = new_nodes[rows[order]]
        targets = selected[rows, cols][order]
        while targets.size:
            # Cap new links per node in each pass so that a hub does not widen every candidate row.
            nodes, starts, node_idx = np.unique(
                targets, return_index=True, return_inverse=True
            )
            rank = np.arange(len(targets)) - starts[node_idx]
            in_batch = rank < degree // 2
            candidates = np.full(
                (len(nodes), degree + rank[in_batch].max() + 1), NO_NODE, np.int32
            )
            candidates[:, :degree] = links[nodes]
            n_links = (candidates != NO_NODE).sum(axis=1)
            candidates[
                node_idx[in_batch], n_links[node_idx[in_batch]] + rank[in_batch]
            ] = sources[in_batch]

            overflows = candidates[:, degree] != NO_NODE
            candidates[overflows, :degree] = self._choose(
                nodes[overflows], candidates[overflows], degree
            )
            links[nodes] = candidates[:, :degree]
            sources = sources[~in_batch]
            targets = targets[~in_batch]


def build_graph(
    vectors: np.ndarray, degree: int, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an HNSW graph and return its layer sizes and flat neighbour array.

    ``vectors`` must be in random order.
    """
    sizes = [len(vectors)]
    while sizes[-1] >= 2 * degree:
        sizes.append(sizes[-1] // degree)
    layer_sizes = np.array(sizes, np.int32)
    flat = np.full((sizes[0] + sum(sizes)) * degree, NO_NODE, np.int32)
    Graph.from_flat(vectors, layer_sizes, flat).insert_all(beam)
    return layer_sizes, flat


def _cache_sized_slices(n_rows: int, width: int) -> list[slice]:
    step = max(1, _VECTOR_ELEMENTS_IN_CACHE // width)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def _paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows."""
    products = np.empty(len(left_rows), np.float32)
    for chunk in _cache_sized_slices(len(products), left.shape[1]):
        operands = left.take(left_rows[chunk], axis=0), right.take(
            right_rows[chunk], axis=0
        )
        np.vecdot(*operands, out=products[chunk])
    return products
