"""Fitted tree ensembles and vectorised scoring of their raw margins."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A tree is an array of nodes with the root first. A value below the threshold goes left.
NODE_DTYPE = np.dtype(
    [
        ("feature_pos", np.intp),
        ("threshold", float),
        ("left_node", np.intp),
        ("right_node", np.intp),
        ("leaf_value", float),
        ("cover", float),
    ]
)
LEAF = -1

# Up to this size, testing every split on whole columns is faster than following each row's path.
_SMALL_TREE_NODES = 63


def predict_leaf_values(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row. `columns` has shape (n_features, n_rows)."""
    is_small = len(tree) <= _SMALL_TREE_NODES
    leaf_indices = (
        _find_leaf_indices(tree.tolist(), columns)
        if is_small
        else _by_paths(tree, columns)
    )
    return np.broadcast_to(tree["leaf_value"].take(leaf_indices), columns.shape[1])


def _find_leaf_indices(
    nodes: list[tuple], columns: np.ndarray, node_idx: int = 0
) -> np.ndarray:
    """Return each row's leaf index as int8, starting the traversal at `node_idx`."""
    feature, threshold, left_node, right_node, *_ = nodes[node_idx]
    if feature == LEAF:
        return np.int8(node_idx)
    left = _find_leaf_indices(nodes, columns, left_node)
    right = _find_leaf_indices(nodes, columns, right_node)
    return right + (columns[feature] < np.float64(threshold)).view(np.int8) * (
        left - right
    )


def _by_paths(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return each row's leaf index by traversing the tree one level at a time."""
    is_leaf = tree["feature_pos"] == LEAF
    children = np.column_stack([tree["right_node"], tree["left_node"]])
    children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
    n_rows = columns.shape[1]
    offsets = np.where(is_leaf, 0, tree["feature_pos"]) * n_rows
    thresholds = tree["threshold"].copy()
    values = columns.ravel()
    row_idx = np.arange(n_rows)
    node_idx = level_nodes = np.zeros(1, np.intp)
    while len(level_nodes := level_nodes[~is_leaf[level_nodes]]):
        node_idx = children.ravel()[
            2 * node_idx + (values[offsets[node_idx] + row_idx] < thresholds[node_idx])
        ]
        level_nodes = children[level_nodes].ravel()
    return node_idx


def to_column_matrix(arrays: Iterable[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a float64 matrix of shape (n_columns, n_rows)."""
    return np.array(
        [array.to_numpy(zero_copy_only=False) for array in arrays], dtype=float
    )


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A fitted ensemble whose margin is `base_score` plus the leaf value from each tree."""

    features: tuple[str, ...]
    base_score: float
    trees: tuple[np.ndarray, ...]

    @classmethod
    def from_nodes(
        cls,
        features: Sequence[str],
        base_score: float,
        trees: Iterable[Iterable[Sequence]],
    ) -> "TreeEnsemble":
        """Build and validate an ensemble from each tree's nodes, in `NODE_DTYPE` field order."""
        tree_arrays = tuple(
            np.array([_fill_nulls(node) for node in nodes], NODE_DTYPE)
            for nodes in trees
        )
        for tree in tree_arrays:
            splits = tree[tree["feature_pos"] != LEAF]
            children = np.concatenate([splits["left_node"], splits["right_node"]])
            has_valid_children = len(set(children) & set(range(1, len(tree)))) == len(
                children
            )
            has_valid_features = set(splits["feature_pos"]) <= set(range(len(features)))
            if not (len(tree) and has_valid_children and has_valid_features):
                raise ValueError(
                    f"Some nodes do not form a tree over {', '.join(features)}"
                )
        return cls(tuple(features), base_score, tree_arrays)

    def margins(self, columns: np.ndarray) -> np.ndarray:
        """Compute the margin for each row in a batch."""
        total = np.full(columns.shape[1], float(self.base_score))
        for tree in self.trees:
            total += predict_leaf_values(tree, columns)
        return total

    def margin(self) -> Column:
        """Return a column expression that computes the margin from the feature columns.

        Uses a vectorised Arrow UDF because even a small ensemble exceeds the JVM's compilation
        limits when written as nested CASE expressions.
        """

        def predict_batch(*features: pa.Array) -> pa.Array:
            return pa.array(self.margins(to_column_matrix(features)))

        return F.arrow_udf(predict_batch, "double")(*self.features)


def _fill_nulls(node: Sequence) -> tuple:
    return tuple(0 if value is None else value for value in node)
