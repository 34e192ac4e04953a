"""Cover trees and dual-tree maximum inner product search (MIPS) within a single task."""

from dataclasses import dataclass

import numpy as np

from cohortlab.llm.batches import concat_ranges

_BASE = 1.3
_LEAF_SIZE = 64
_SCORE_BATCH_SIZE = 1 << 20
_ROUNDING_TOLERANCE = 1e-9
_NO_SCORE = np.iinfo(np.int64).min + 1


@dataclass(frozen=True)
class CoverTree:
    """A tree of bounding balls centred on data points, stored as arrays indexed by node.

    Node 0 is the root. Each node covers the points `order[start : start + size]`, all within
    `radius` of point `centre`. Its children are stored consecutively, and the first shares its
    centre. Child radii are at most `radius / _BASE`, and child centres are more than that distance
    apart. Every point has its own leaf; nodes with few or identical points split directly into
    leaves.
    """

    points: np.ndarray
    order: np.ndarray
    centre: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        """Build a cover tree over the rows of a non-empty matrix."""
        order = np.arange(len(points))
        nodes, node_metadata = [(0, 0, len(points))], []
        for centre, start, size in nodes:
            if size == 1:
                node_metadata.append((0.0, 0, 0))
                continue
            members = order[start : start + size]
            offsets = points[members] - points[centre]
            sq_distances = np.einsum("ij,ij->i", offsets, offsets)
            splittable = size > _LEAF_SIZE and sq_distances.max() > 0
            assignments = (
                _assign_to_net_centres(offsets, sq_distances)
                if splittable
                else np.arange(size)
            )
            centres, sizes = np.unique(assignments, return_counts=True)
            node_metadata.append(
                (np.sqrt(sq_distances.max()), len(nodes), len(centres))
            )
            starts = start + np.cumsum(sizes) - sizes
            nodes.extend(zip(members[centres], starts, sizes, strict=True))
            members[:] = members[
                np.lexsort([assignments != np.arange(size), assignments])
            ]
        return cls(
            points,
            order,
            *map(np.array, zip(*nodes)),
            *map(np.array, zip(*node_metadata)),
        )

    def members(self, node: int) -> np.ndarray:
        """Return the indices of the points in a node's subtree."""
        return self.order[self.start[node] : self.start[node] + self.size[node]]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated child indices of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])


def _assign_to_net_centres(offsets: np.ndarray, sq_norms: np.ndarray) -> np.ndarray:
    """Select centres farthest-first until all points are covered; return each point's nearest."""
    assignments = np.zeros(len(offsets), np.int64)
    min_sq_distances = sq_norms.copy()
    sq_cover_radius = sq_norms.max() / _BASE**2
    while min_sq_distances[farthest := min_sq_distances.argmax()] > sq_cover_radius:
        sq_distances = sq_norms + sq_norms[farthest] - 2 * (offsets @ offsets[farthest])
        assignments[sq_distances < min_sq_distances] = farthest
        np.minimum(min_sq_distances, sq_distances, out=min_sq_distances)
    return assignments


class DualTreeSearch:
    """Top-`k` inner product search for each query, over integer-valued vectors.

    Ties are broken by lowest data row index. `excluded_rows` holds the data row to exclude for
    each query, or -1 for none.
    """

    def __init__(
        self, queries: np.ndarray, data: np.ndarray, excluded_rows: np.ndarray, k: int
    ):
        self._queries = CoverTree.build(queries)
        self._data = CoverTree.build(data)
        self._query_norms = np.linalg.norm(queries, axis=1)
        self._data_norms = np.linalg.norm(data, axis=1)
        exact_in_doubles = self._query_norms.max() * self._data_norms.max() < 2**52
        self._number = np.float64 if exact_in_doubles else np.int64
        self._own, self._k = excluded_rows, k
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._rows = np.zeros((len(queries), k), np.int64)
        self.n_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the matches as arrays of (query row, data row, score)."""
        self._offer(self._queries.members(0), self._data.centre[:1])
        self._descend(0, np.array([0]))
        has_score = self._scores > _NO_SCORE
        return np.nonzero(has_score)[0], self._rows[has_score], self._scores[has_score]

    def _descend(self, query_node: int, frontier: np.ndarray) -> None:
        """Search a query node against data nodes whose centres have already been scored for it.

        Larger nodes are expanded first: data nodes down to the query node's radius, then the query
        node itself.
        """
        data_tree = self._data
        query_rows = self._queries.members(query_node)
        is_leaf = len(query_rows) <= _LEAF_SIZE or self._queries.radius[query_node] == 0
        min_radius = 0 if is_leaf else self._queries.radius[query_node]
        while True:
            frontier = frontier[
                self._promising(query_node, frontier) & (data_tree.size[frontier] > 1)
            ]
            should_expand = data_tree.radius[frontier] >= max(
                min_radius, data_tree.radius[frontier].max(initial=0) / 2
            )
            if not should_expand.any():
                break
            children = data_tree.children(frontier[should_expand])
            children = children[self._promising(query_node, children)]
            is_unscored = ~np.isin(
                children, data_tree.first_child[frontier[should_expand]]
            )
            self._offer(query_rows, data_tree.centre[children[is_unscored]])
            frontier = np.concatenate([frontier[~should_expand], children])
        if len(frontier):
            for child in self._queries.children(np.array([query_node])):
                self._descend(child, frontier)

    def _promising(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Return a mask of data nodes whose upper bound reaches the query node's lowest k-th score."""
        query_tree, data_tree = self._queries, self._data
        query_centre = query_tree.centre[query_node]
        data_centres = data_tree.centre[data_nodes]
        query_norm = self._query_norms[query_centre]
        data_norms = self._data_norms[data_centres]
        norm_bound = (
            (query_norm + query_tree.radius[query_node])
            * (data_norms + data_tree.radius[data_nodes])
            * (1 + _ROUNDING_TOLERANCE)
        )
        upper_bound = (
            data_tree.points[data_centres] @ query_tree.points[query_centre]
            + norm_bound
            - query_norm * data_norms
        )
        return upper_bound >= self._scores[query_tree.members(query_node), -1].min()

    def _offer(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        """Score data rows against queries and merge the results into each query's top k."""
        if not len(data_rows):
            return
        self.n_scored += len(query_rows) * len(data_rows)
        candidates = self._data.points[data_rows].astype(self._number, copy=False)
        for query_batch in np.array_split(
            query_rows, 1 + len(query_rows) * len(data_rows) // _SCORE_BATCH_SIZE
        ):
            new_scores = (
                self._queries.points[query_batch].astype(self._number) @ candidates.T
            ).astype(np.int64)
            new_scores[self._own[query_batch, None] == data_rows] = _NO_SCORE
            scores = np.hstack([self._scores[query_batch], new_scores])
            kth_score = np.partition(scores, -self._k, axis=1)[:, [-self._k]]
            query_idx, col_idx = np.nonzero(scores >= kth_score)
            current_rows = self._rows[
                query_batch[query_idx], np.minimum(col_idx, self._k - 1)
            ]
            merged_rows = np.where(
                col_idx < self._k,
                current_rows,
                data_rows[np.maximum(col_idx - self._k, 0)],
            )
            order = np.lexsort([merged_rows, -scores[query_idx, col_idx], query_idx])
            query_starts = np.searchsorted(query_idx, np.arange(len(query_batch)))
            top_k_idx = order[query_starts[:, None] + np.arange(self._k)]
            self._scores[query_batch], self._rows[query_batch] = (
                scores[query_idx, col_idx][top_k_idx],
                merged_rows[top_k_idx],
            )
