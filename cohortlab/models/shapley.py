"""Exact per-feature Shapley values for a tree ensemble's margin.

The value of a feature coalition is the expected margin when splits on those features follow the
row and all other splits average their children, weighted by cover. This value function is a sum
over leaves. Each leaf's term is a product with one factor per feature on its path: for a feature
in the coalition, 1 if the row satisfies its split conditions and 0 if not; for any other feature,
the fraction of cover that satisfies them. The Shapley values of such a product are integrals of
low-degree polynomials (Owen, 1972), which Gaussian quadrature evaluates exactly. They depend only
on which features' conditions a row satisfies, so they are precomputed per leaf and looked up per
row.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.models.trees import LEAF, TreeEnsemble, to_column_matrix

# Maps each feature on a path to the cover fraction and row mask that satisfy its split conditions.
_Path = dict[int, tuple[float, np.ndarray]]


def _iter_leaf_paths(
    tree: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[float, _Path]]:
    nodes, stack = tree.tolist(), [(0, {})]
    while stack:
        node_idx, path = stack.pop()
        feature, threshold, left, right, leaf_value, _ = nodes[node_idx]
        if feature == LEAF:
            yield leaf_value, path
            continue
        cover_fraction, row_mask = path.get(feature, (1.0, True))
        goes_left = columns[feature] < threshold
        covers = nodes[left][-1], nodes[right][-1]
        for child, cover, branch_mask in zip(
            (left, right), covers, (goes_left, ~goes_left), strict=True
        ):
            stack.append(
                (
                    child,
                    path
                    | {
                        feature: (
                            cover_fraction * cover / sum(covers),
                            row_mask & branch_mask,
                        )
                    },
                )
            )


def _group_by_split_outcomes(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Assign the same group id to rows that have the same outcome at every split."""
    group_ids = np.zeros(columns.shape[1], np.int64)
    for n_splits, node in enumerate(tree[tree["feature_pos"] != LEAF], start=1):
        group_ids += group_ids + (columns[node["feature_pos"]] < node["threshold"])
        if n_splits % 32 == 0:
            group_ids, _ = pd.factorize(group_ids)
    return pd.factorize(group_ids)[0]


class Explainer:
    """Per-leaf Shapley lookup tables for one model.

    `base_value` is the expected margin when no features are known.
    """

    def __init__(self, model: TreeEnsemble):
        points, weights = np.polynomial.legendre.leggauss(len(model.features) // 2 + 1)
        points, weights = (points[:, None, None] + 1) / 2, weights[:, None, None] / 2

        def build_leaf_table(
            leaf_value: float, cover_fractions: np.ndarray
        ) -> np.ndarray:
            indicators = (
                np.arange(2 ** len(cover_fractions))
                >> np.arange(len(cover_fractions))[:, None]
                & 1
            )
            deltas = indicators - cover_fractions[:, None]
            factors = cover_fractions[:, None] + points * deltas
            other_factors = factors.prod(axis=1, keepdims=True) / factors
            return leaf_value * deltas * (weights * other_factors).sum(axis=0)

        self.base_value = model.base_score
        self._tables = [(tree, []) for tree in model.trees]
        for tree, tables in self._tables:
            for leaf_value, path in _iter_leaf_paths(
                tree, np.empty((len(model.features), 0))
            ):
                cover_fractions = [fraction for fraction, _ in path.values()]
                self.base_value += leaf_value * math.prod(cover_fractions)
                tables.append(build_leaf_table(leaf_value, np.array(cover_fractions)))

    def contributions(self, columns: np.ndarray) -> np.ndarray:
        """Return a batch's Shapley values as an (n_rows, n_features) matrix.

        Each tree is evaluated once per group of rows with identical split outcomes.
        """
        total = np.zeros(columns.shape[::-1])
        for tree, tables in self._tables:
            group_ids = _group_by_split_outcomes(tree, columns)
            representatives = np.empty(group_ids.max(initial=-1) + 1, np.intp)
            representatives[group_ids] = np.arange(len(group_ids))
            group_contributions = np.zeros((len(representatives), len(columns)))
            for table, (_, path) in zip(
                tables, _iter_leaf_paths(tree, columns[:, representatives]), strict=True
            ):
                bitmask = sum(
                    row_mask << bit for bit, (_, row_mask) in enumerate(path.values())
                )
                group_contributions[:, list(path)] += table.T[bitmask]
            total += group_contributions.take(group_ids, axis=0)
        return total


def explain(
    df: DataFrame, model: TreeEnsemble, model_name: str, id_column: str
) -> DataFrame:
    """Return Shapley values in long format, with one row per input row and feature.

    Rows with missing features are dropped. `base_value` plus a row's contributions is its margin.
    """
    explainer = Explainer(model)

    def compute_contributions(*features: pa.Array) -> pa.Array:
        shap_values = explainer.contributions(to_column_matrix(features))
        offsets = np.arange(0, shap_values.size + 1, len(features), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, shap_values.ravel())

    contributions_df = df.dropna(subset=list(model.features)).select(
        id_column,
        F.array(*model.features).cast("array<double>").alias("values"),
        F.arrow_udf(compute_contributions, "array<double>")(*model.features).alias(
            "contributions"
        ),
    )
    return contributions_df.select(
        "*", F.posexplode("contributions").alias("at", "contribution")
    ).select(
        F.lit(model_name).alias("model_name"),
        id_column,
        F.lit(list(model.features))[F.col("at")].alias("feature"),
        F.col("values")[F.col("at")].alias("feature_value"),
        "contribution",
        F.lit(float(explainer.base_value)).alias("base_value"),
    )


def importance(contributions_df: DataFrame) -> DataFrame:
    """Rank each model's features by their mean absolute contribution."""
    summary_df = contributions_df.groupBy("model_name", "feature").agg(
        F.count("*").alias("n_people"),
        F.avg(F.abs("contribution")).alias("importance"),
        F.min("contribution").alias("min_contribution"),
        F.max("contribution").alias("max_contribution"),
    )
    rank_window = Window.partitionBy("model_name").orderBy(
        F.desc("importance"), "feature"
    )
    rank = F.row_number().over(rank_window).alias("place")
    return summary_df.select("model_name", "feature", rank, *summary_df.columns[2:])
