"""A hierarchical navigable small-world (HNSW) graph over one shard's unit vectors, built and searched in batches.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using Hierarchical Navigable Small
World graphs" (2018). Points are expected in random order, so each layer is simply a prefix of the layer below.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from clickweir.llm.arrays import concat_ranges

DEGREE = 16
BUILD_BEAM_WIDTH = 32

# Bounds memory use: a search keeps one visited flag per (query, point) pair.
QUERY_BATCH_SIZE = 512

_NO_NEIGHBOUR = -1
_STEP_BATCH_SIZE = 4096


class HnswGraph:
    """An HNSW index. ``layers[0]`` holds every point's neighbours, padded with -1; higher layers cover fewer points."""

    def __init__(self, points: np.ndarray, layers: list[np.ndarray]):
        self.points, self.layers = points, layers

    @classmethod
    def build(cls, points: np.ndarray) -> HnswGraph:
        layer_sizes = [len(points)]
        while layer_sizes[-1] > DEGREE:
            layer_sizes.append(layer_sizes[-1] // DEGREE)
        max_degrees = [2 * DEGREE] + [DEGREE] * len(layer_sizes)
        graph = cls(
            points,
            [
                np.full(shape, _NO_NEIGHBOUR, np.int32)
                for shape in zip(layer_sizes, max_degrees)
            ],
        )
        start = 1
        while start < len(points):
            end = min(
                2 * start,
                start + QUERY_BATCH_SIZE,
                *(size for size in layer_sizes if size > start),
            )
            graph._insert(np.arange(start, end))
            start = end
        return graph

    def within(
        self,
        queries: np.ndarray,
        min_similarity: float,
        beam_width: int,
        self_idx: np.ndarray | None = None,
    ) -> np.ndarray:
        """Run an approximate range search and return a query-by-point mask of matches at or above ``min_similarity``.

        Beam search finds the nearest points, then a flood fill expands through all neighbours in range, so the number
        of matches is unbounded. Queries that are in the graph also start from their own node, given by ``self_idx``.
        """
        nearest = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers):
            nearest, similarity = self._search(
                layer, queries, nearest, beam_width if layer is self.layers[0] else 1
            )
        is_match = np.zeros((len(queries), len(self.points)), bool)
        query_idx, rank = np.nonzero(similarity >= min_similarity)
        is_match[query_idx, nearest[query_idx, rank]] = True
        if self_idx is not None:
            is_match[np.arange(len(queries)), self_idx] = True
        self._flood(queries, min_similarity, is_match.reshape(-1))
        return is_match

    def _flood(
        self, queries: np.ndarray, min_similarity: float, is_match: np.ndarray
    ) -> None:
        neighbours, offsets = self._undirected
        n_points = len(self.points)
        visited = is_match.copy()
        stack = [np.flatnonzero(is_match)]
        while stack:
            frontier = stack.pop()
            if len(frontier) > _STEP_BATCH_SIZE:
                stack.append(frontier[_STEP_BATCH_SIZE:])
            query_idx, point_idx = np.divmod(frontier[:_STEP_BATCH_SIZE], n_points)
            degrees = offsets[point_idx + 1] - offsets[point_idx]
            reached = (
                np.repeat(query_idx * n_points, degrees)
                + neighbours[concat_ranges(offsets[point_idx], degrees)]
            )
            reached = np.unique(reached[~visited[reached]])
            visited[reached] = True
            reached = reached[
                self._similarity(queries, *np.divmod(reached, n_points))
                >= min_similarity
            ]
            is_match[reached] = True
            if len(reached):
                stack.append(reached)

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """The base layer in CSR format, made undirected because points in dense clusters may have no incoming edges."""
        n_points = len(self.points)
        source, rank = np.nonzero(self.layers[0] != _NO_NEIGHBOUR)
        target = self.layers[0][source, rank].astype(np.int64)
        source, target = np.divmod(
            np.union1d(source * n_points + target, target * n_points + source), n_points
        )
        return target, np.searchsorted(source, np.arange(n_points + 1))

    def _similarity(
        self, queries: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        return paired_dot_products(queries, query_idx, self.points, point_idx)

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched best-first search and return each query's top ``beam_width`` points and their similarities."""
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NEIGHBOUR] = True
        nearest = np.full((len(queries), beam_width), _NO_NEIGHBOUR, np.int32)
        similarity = np.full(nearest.shape, -np.inf, np.float32)
        unexplored = np.zeros(nearest.shape, bool)
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            unvisited = ~visited[active[:, None], candidates]
            query_idx = active[np.nonzero(unvisited)[0]]
            point_idx = candidates[unvisited]
            visited[query_idx, point_idx] = True
            scores = np.full(candidates.shape, -np.inf, np.float32)
            scores[unvisited] = self._similarity(queries, query_idx, point_idx)
            order = np.argsort(
                -np.hstack([similarity[active], scores]), axis=1, kind="stable"
            )[:, :beam_width]
            for current, new in (
                (nearest, candidates),
                (similarity, scores),
                (unexplored, unvisited),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], new]), order, axis=1
                )
            active = active[unexplored[active].any(axis=1)]
            rank = unexplored[active].argmax(axis=1)
            unexplored[active, rank] = False
            candidates = layer[nearest[active, rank]]
        return nearest, similarity

    def _insert(self, new_idx: np.ndarray) -> None:
        """Insert points with the same top layer. They are not yet reachable by search, so compare them pairwise too."""
        points = self.points[new_idx]
        batch_similarity = points @ points.T
        np.fill_diagonal(batch_similarity, -np.inf)
        batch_neighbours = new_idx[
            np.argsort(-batch_similarity, axis=1)[
                :, : min(DEGREE // 2, len(new_idx) - 1)
            ]
        ]
        nearest = np.zeros((len(new_idx), 1), np.int32)
        for layer in reversed(self.layers):
            in_layer = new_idx[-1] < len(layer)
            nearest, _ = self._search(
                layer, points, nearest, BUILD_BEAM_WIDTH if in_layer else 1
            )
            if in_layer:
                layer[new_idx, :DEGREE] = self._diverse(
                    new_idx, np.hstack([nearest, batch_neighbours]), DEGREE
                )
                self._link_back(layer, new_idx)

    def _link_back(self, layer: np.ndarray, new_idx: np.ndarray) -> None:
        """Add reverse edges to the new points, pruning neighbour lists that exceed the layer's maximum degree."""
        row, rank = np.nonzero(layer[new_idx] != _NO_NEIGHBOUR)
        source = new_idx[row]
        target = layer[new_idx[row], rank]
        missing = (layer[target] != source[:, None]).all(axis=1)
        source, target = source[missing], target[missing]
        order = np.lexsort((-self._similarity(self.points, source, target), target))
        targets, first_idx, row = np.unique(
            target[order], return_index=True, return_inverse=True
        )
        rank = np.arange(len(order)) - first_idx[row]
        new_neighbours = np.full((len(targets), DEGREE // 2), _NO_NEIGHBOUR)
        within_limit = rank < new_neighbours.shape[1]
        new_neighbours[row[within_limit], rank[within_limit]] = source[order][
            within_limit
        ]

        max_degree = layer.shape[1]
        candidates = -np.sort(-np.hstack([layer[targets], new_neighbours]), axis=1)
        layer[targets] = candidates[:, :max_degree]
        rows_to_prune = np.flatnonzero(candidates[:, max_degree] != _NO_NEIGHBOUR)
        for start in range(0, len(rows_to_prune), QUERY_BATCH_SIZE):
            rows = rows_to_prune[start : start + QUERY_BATCH_SIZE]
            layer[targets[rows]] = self._diverse(
                targets[rows], candidates[rows], max_degree
            )

    def _diverse(
        self, point_idx: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` neighbours per point, preferring candidates closer to it than to any already selected."""
        similarity = (self.points[candidates] @ self.points[point_idx, :, None])[
            :, :, 0
        ]
        similarity[candidates == _NO_NEIGHBOUR] = -np.inf
        order = np.argsort(-similarity, axis=1)
        candidates, similarity = (
            np.take_along_axis(array, order, axis=1)
            for array in (candidates, similarity)
        )
        points = self.points[candidates]
        dominates = points @ points.transpose(0, 2, 1) > similarity[:, None, :]
        pruned = candidates == _NO_NEIGHBOUR
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :k], axis=1
        )


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, gathering them in batches to bound memory use."""
    products = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(products), _STEP_BATCH_SIZE):
        batch = slice(start, start + _STEP_BATCH_SIZE)
        products[batch] = np.einsum(
            "nd,nd->n",
            left.take(left_rows[batch], axis=0),
            right.take(right_rows[batch], axis=0),
        )
    return products
