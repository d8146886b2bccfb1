"""Cover trees (Beygelzimer, Kakade and Langford, 2006) and dual-tree maximum inner product search.

If all queries in one node lie within a of its centre q, and all points in another within b of its centre p,
their inner products are bounded by q.p + a |p| + b |q| + a b (Curtin and Ram, 2014). The node pair is
pruned when this upper bound is below the lowest current k-th best score among those queries.
"""

import math
from collections.abc import Iterator

import numpy as np

from trunkwatch.llm.arrays import lengths_to_offsets, concat_ranges

_SCALE_BASE = 1.3
_SCORES_PER_BATCH = 2**20
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Relative tolerance added to upper bounds so that rounding error never prunes a tie.
_TOLERANCE = 1e-9


def _build_epsilon_net(
    points: np.ndarray, indices: np.ndarray, scale: float
) -> Iterator[np.ndarray]:
    """Yield groups of indices within ``scale`` of their centre (the first index), with centres further apart."""
    candidates = points[indices]
    squared_norms = np.einsum("ij,ij->i", candidates, candidates)
    while len(indices):
        is_near = (
            squared_norms - 2 * (candidates @ candidates[0])
            <= scale * scale - squared_norms[0]
        )
        is_near[0] = True
        yield (group := indices[is_near])
        remaining = slice(1, None) if len(group) == 1 else ~is_near
        indices = indices[remaining]
        candidates = candidates[remaining]
        squared_norms = squared_norms[remaining]


class CoverTree:
    """Array-backed cover tree. Each node is a range of ``order`` that starts with its centre; node 0 is the root.

    A node's children cover it at the next lower power of the scale base, and their centres are separated by
    more than that scale. The first child shares its parent's centre.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 16) -> None:
        self.points = points
        self.order = np.arange(len(points))
        starts = [0]
        sizes = [len(points)]
        radii = []
        first_children = []
        for start, size in zip(starts, sizes, strict=True):
            first_children.append(len(starts))
            if size == 1:
                radii.append(0.0)
                continue
            members = self.order[start : start + size]
            distances = np.linalg.norm(points[members] - points[members[0]], axis=1)
            radii.append(radius := distances.max())
            if size > leaf_size and 0 < radius < math.inf:
                scale = _SCALE_BASE ** (
                    math.ceil(math.log(radius, _SCALE_BASE) - _TOLERANCE) - 1
                )
                groups = [
                    members[distances <= scale],
                    *_build_epsilon_net(points, members[distances > scale], scale),
                ]
                members[:] = np.concatenate(groups)
                sizes += (child_sizes := list(map(len, groups)))
                starts += (start + lengths_to_offsets(child_sizes)[:-1]).tolist()
        self.starts = np.array(starts)
        self.sizes = np.array(sizes)
        self.radii = np.array(radii)
        self._first_children = np.array(first_children)
        self._child_counts = np.diff(self._first_children, append=len(starts))
        self.is_leaf = self._child_counts == 0
        self.centres = points[self.order[self.starts]]
        self.norms = np.linalg.norm(self.centres, axis=1)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given nodes."""
        return concat_ranges(self._first_children[nodes], self._child_counts[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the point indices of the given nodes, grouped by node."""
        return self.order[concat_ranges(self.starts[nodes], self.sizes[nodes])]

    def refine(self, nodes: np.ndarray, max_radius: float) -> np.ndarray:
        """Replace nodes with their children until every node is a leaf or has a radius of at most ``max_radius``."""
        while (
            should_expand := (self.radii[nodes] > max_radius) & ~self.is_leaf[nodes]
        ).any():
            nodes = np.append(
                nodes[~should_expand], self.children(nodes[should_expand])
            )
        return nodes


class DualTreeSearch:
    """Find the top ``k`` points by inner product for each query, breaking ties by lowest point index.

    Vectors must be integer-valued. Points with the same label as the query are excluded. ``compared``
    counts the query-point pairs that were not pruned.
    """

    def __init__(
        self,
        query_tree: CoverTree,
        query_labels: np.ndarray,
        data_tree: CoverTree,
        labels: np.ndarray,
        k: int,
    ) -> None:
        self._queries = query_tree
        self._query_labels = query_labels
        self._data = data_tree
        self._labels = labels
        self._k = min(k, len(labels))
        self._scores = np.full((len(query_labels), self._k), _LOWEST)
        self._found = np.full((len(query_labels), self._k), len(labels))
        self._fits_doubles = (
            np.abs(query_tree.points).sum(1).max()
            * np.abs(data_tree.points).max(initial=0)
            < 2**53
        )
        self.compared = 0

    def _worst_kth(self, query_nodes: np.ndarray) -> np.ndarray:
        kth_scores = self._scores[self._queries.members(query_nodes), -1]
        min_scores = np.minimum.reduceat(
            kth_scores, lengths_to_offsets(self._queries.sizes[query_nodes])[:-1]
        )
        return np.where(min_scores == _LOWEST, -np.inf, min_scores)

    def _bounds(self, query_nodes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        queries, data = self._queries, self._data
        max_products = np.outer(
            queries.norms[query_nodes] + queries.radii[query_nodes],
            data.norms[nodes] + data.radii[nodes],
        )
        slack = max_products * (1 + _TOLERANCE) - np.outer(
            queries.norms[query_nodes], data.norms[nodes]
        )
        return np.nan_to_num(
            queries.centres[query_nodes] @ data.centres[nodes].T + slack,
            False,
            np.inf,
            np.inf,
            np.inf,
        )

    def _products(self, query_ids: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
        left = self._queries.points[query_ids]
        right = self._data.points[point_ids].T
        if self._fits_doubles:
            return (left @ right).astype(np.int64)
        to_python_int = np.frompyfunc(int, 1, 1)
        return np.clip(
            to_python_int(left) @ to_python_int(right), _LOWEST, _HIGHEST
        ).astype(np.int64)

    def _compare(self, query_ids: np.ndarray, point_ids: np.ndarray) -> None:
        """Score the queries against the points and merge the results into each query's top-k list."""
        k = self._k
        scores = self._products(query_ids, point_ids)
        self.compared += scores.size
        is_same_label = self._query_labels[query_ids, None] == self._labels[point_ids]
        scores[is_same_label] = _LOWEST
        thresholds = self._scores[query_ids, -1]
        if len(point_ids) > k:
            thresholds = np.maximum(thresholds, np.partition(scores, -k)[:, -k])
        row, column = np.nonzero((scores >= thresholds[:, None]) & ~is_same_label)
        updated_ids, new_counts = np.unique(query_ids[row], return_counts=True)
        all_queries = np.append(np.repeat(updated_ids, k), query_ids[row])
        all_scores = np.append(self._scores[updated_ids], scores[row, column])
        all_points = np.append(self._found[updated_ids], point_ids[column])
        top_k = np.lexsort((all_points, ~all_scores, all_queries))[
            lengths_to_offsets(new_counts + k)[:-1, None] + np.arange(k)
        ]
        self._scores[updated_ids], self._found[updated_ids] = (
            all_scores[top_k],
            all_points[top_k],
        )

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse both trees, most promising pairs first, and return the query, point and score of each match."""
        queries = self._queries
        data = self._data
        root = np.zeros(1, int)
        stack = [(root, np.full(1, np.inf), root)]
        while stack:
            query_nodes, bounds, nodes = stack.pop()
            query_nodes = queries.refine(
                query_nodes[bounds >= self._worst_kth(query_nodes)],
                data.radii[nodes].max(),
            )
            if len(query_nodes) == 0:
                continue
            bounds = self._bounds(query_nodes, nodes)
            should_score = (
                bounds >= self._worst_kth(query_nodes)[:, None]
            ) & data.is_leaf[nodes]
            query_ids = queries.members(query_nodes[should_score.any(1)])
            point_ids = data.members(nodes[should_score.any(0)])
            batch_size = max(_SCORES_PER_BATCH // max(len(query_ids), 1), 1)
            for start in range(0, len(point_ids), batch_size):
                self._compare(query_ids, point_ids[start : start + batch_size])
            # Each query node visits its highest-bound data node first, tightening the pruning threshold for the rest.
            internal_idx = np.flatnonzero(~data.is_leaf[nodes])
            best_idx = (
                internal_idx[bounds[:, internal_idx].argmax(1)]
                if len(internal_idx)
                else internal_idx
            )
            for is_best in (False, True):
                for idx in internal_idx:
                    if (mask := (best_idx == idx) == is_best).any():
                        stack.append(
                            (
                                query_nodes[mask],
                                bounds[mask, idx],
                                data.children(nodes[[idx]]),
                            )
                        )
        query, rank = np.nonzero(self._found < len(self._labels))
        return query, self._found[query, rank], self._scores[query, rank]
