"""Gradient-boosted tree training with log loss or squared error.

Trees follow the same rules as MLlib's GBT, which processes every row as an object at each level of
each tree. Here Spark first aggregates rows with identical bins into cells. Each level then takes one
pass, in which tasks sum residuals by node, feature and bin and return only those histograms.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.models.blocks import held, merge_partials
from cohortlab.models.cells import Cells, compute_bin_edges, build_cell_blocks
from cohortlab.models.settings import EARLY_STOPPING_ROUNDS, BoostingParams
from cohortlab.models.trees import LEAF, NODE_DTYPE, TreeEnsemble, sigmoid
from cohortlab.operators.evaluation import THRESHOLD
from cohortlab.operators.features import ModelInputs
from cohortlab.operators.sampling import SEED, seeded_hash

# Number of trees to fit before re-caching the margins and evaluating the validation loss.
_TREES_PER_CHUNK = 10


@dataclass(frozen=True)
class Examples:
    """Complete training rows from a materialised table, reusable across fits."""

    model: ModelInputs
    rows: DataFrame
    n_rows: int
    n_positive: int
    largest_target: float

    @classmethod
    def of(cls, rows: DataFrame, model: ModelInputs, id_column: str) -> "Examples":
        """Build a training set and compute its row and target statistics.

        Fits depend only on the rows, not on the file layout or the cluster.
        """
        target = F.col(model.target).cast("double")
        stats = rows.agg(
            F.count("*"), F.count_if(target == 1), F.max(F.abs(target))
        ).first()
        train_df = rows.select(
            F.col(id_column).alias("_id"), *model.features, target.alias("_target")
        )
        return cls(model, train_df, *stats)

    def grow(
        self,
        settings: BoostingParams,
        seed: int = SEED,
        val_df: DataFrame | None = None,
    ) -> TreeEnsemble:
        """Train on all rows. If `val_df` has rows, stop early and truncate to the best iteration."""
        features = self.model.features
        logistic = self.model.is_binary
        if not self.n_rows:
            return TreeEnsemble.from_nodes(features, 0.0, [])
        extra_weight = settings.positive_weight - 1 if logistic else 0.0
        total_weight = self.n_rows + extra_weight * self.n_positive
        quantum = math.ulp(2 * total_weight * (self.largest_target or 1))
        booster = _Booster(
            settings, seed, logistic, extra_weight, total_weight, quantum
        )
        weighted_df = self.rows.withColumn(
            "_weight", 1 + extra_weight * F.col("_target")
        )
        edges = compute_bin_edges(
            weighted_df, features, self.n_rows, total_weight, seed
        )
        train_df = self.rows.withColumn(
            "_target", F.rint(F.col("_target") / quantum) * quantum
        )
        train_df = train_df.withColumn("_draw", seeded_hash("_id", seed, "trees"))
        # Subsampling selects individual rows for each tree, so in that case rows are not merged.
        extra_group_cols = ["_draw"] if settings.row_share < 1 else []
        trees = []
        with ExitStack() as stack:
            cells = stack.enter_context(
                held(build_cell_blocks(train_df, features, edges, extra_group_cols))
            )
            if val_df is None or val_df.isEmpty():
                while len(trees) < settings.n_trees:
                    trees += booster.stretch(cells, tuple(trees))
            else:
                val_df = val_df.withColumn(
                    "_target", F.col(self.model.target).cast("double")
                )
                val_cells = stack.enter_context(
                    held(build_cell_blocks(val_df, features, edges))
                )

                def train_and_evaluate() -> Iterator[float]:
                    while len(prior_trees := tuple(trees)) < settings.n_trees:
                        trees.extend(new_trees := booster.stretch(cells, prior_trees))
                        yield from booster.losses(val_cells, prior_trees, new_trees)

                del trees[find_best_tree_count(train_and_evaluate()) :]
        return TreeEnsemble.from_nodes(
            features, 0.0, [_unbin_thresholds(tree, edges) for tree in trees]
        )


@dataclass(frozen=True)
class _Booster:
    """Runs the distributed passes of a single fit.

    Values are quantised to multiples of `grain`, so sums do not depend on the order of addition.
    """

    settings: BoostingParams
    seed: int
    logistic: bool
    extra_weight: float
    total_weight: float
    grain: float

    def stretch(self, cells: RDD, prior_trees: tuple) -> tuple:
        """Fit the next chunk of trees after `prior_trees`."""
        new_trees = ()
        with held(
            cells.map(lambda block: vars(Cells(**block).after(prior_trees)))
        ) as updated_cells:
            for tree_index in range(len(prior_trees), self.settings.n_trees)[
                :_TREES_PER_CHUNK
            ]:
                new_trees += (self._tree(updated_cells, new_trees, tree_index),)
        return new_trees

    def losses(self, cells: RDD, prior_trees: tuple, new_trees: tuple) -> np.ndarray:
        """Compute the loss after each new tree, excluding the constant within-cell term."""

        def compute_block_losses(fields: dict) -> np.ndarray:
            block = Cells(**fields).after(prior_trees)
            n = block.n_rows
            target_sum = block.target_sum
            margins = block.margins(new_trees)
            if self.logistic:
                return np.array(
                    [(n * np.logaddexp(0, x) - target_sum * x).sum() for x in margins]
                )
            return np.array([((target_sum - n * x) ** 2 / n).sum() for x in margins])

        return merge_partials(cells.map(compute_block_losses))

    def _tree(self, cells: RDD, new_trees: tuple, tree_index: int) -> np.ndarray:
        """Fit a tree to the residuals, using one pass per level."""
        rng = np.random.default_rng([self.seed % 2**64, tree_index])
        hash_multiplier = rng.integers(2**64, dtype=np.uint64) | 1
        # The first tree has no shrinkage. The log loss Hessian is at most 1/4, so its step is 4x.
        step_size = (4 if self.logistic else 1) * (
            self.settings.learning_rate if tree_index else 1
        )

        def make_leaf(sums: np.ndarray) -> tuple:
            residual, *_, weight = sums
            return LEAF, 0, LEAF, LEAF, step_size * residual / (weight or 1), weight

        def compute_cumulative_histograms(
            tree: np.ndarray, leaves: list[int]
        ) -> np.ndarray:
            def compute_block_histograms(fields: dict) -> np.ndarray:
                block = Cells(**fields).within(tree, leaves).after(new_trees)
                return block.histograms(
                    tree, leaves, self._amounts(block, hash_multiplier)
                )

            return merge_partials(cells.map(compute_block_histograms)).cumsum(axis=-1)

        frontier = dict(
            enumerate(
                compute_cumulative_histograms(
                    np.array([make_leaf(np.zeros(2))], NODE_DTYPE), [0]
                )
            )
        )
        nodes = [make_leaf(frontier[0][:, 0, -1])]
        for depth in range(1, self.settings.max_depth + 1):
            splits = []
            for node, left in sorted(frontier.items()):
                right = left[..., -1:] - left
                if best_split := self._split(left, right, rng):
                    feature, last_bin = best_split
                    children = len(nodes), len(nodes) + 1
                    nodes[node] = (feature, last_bin + 1, *children, *nodes[node][-2:])
                    nodes += [
                        make_leaf(side[:, feature, last_bin]) for side in (left, right)
                    ]
                    splits.append((*sorted(children, key=lambda x: nodes[x][-1]), left))
            if not splits or depth == self.settings.max_depth:
                break
            # Aggregate only the lower-weight child and derive its sibling by histogram subtraction.
            frontier = {}
            histograms = compute_cumulative_histograms(
                np.array(nodes, NODE_DTYPE), [x for x, *_ in splits]
            )
            for (smaller_child, larger_child, parent_hist), child_hist in zip(
                splits, histograms, strict=True
            ):
                frontier |= {
                    smaller_child: child_hist,
                    larger_child: parent_hist - child_hist,
                }
        return np.array(nodes, NODE_DTYPE)

    def _amounts(self, block: Cells, hash_multiplier: np.uint64) -> list[np.ndarray]:
        """Return each cell's weighted residual, row count and, if classes are weighted, weight."""
        prediction = (
            0.5 + np.tanh(block.margin / 2) / 2 if self.logistic else block.margin
        )
        size_stats = [block.n_rows.astype(float)]
        target_sum = block.target_sum.astype(float)
        if self.extra_weight:
            size_stats.append(
                self._rounded(block.n_rows + self.extra_weight * target_sum)
            )
            target_sum = (1 + self.extra_weight) * target_sum
        stats = [self._rounded(target_sum - size_stats[-1] * prediction), *size_stats]
        if block.draw is None:
            return stats
        is_sampled = block.draw * hash_multiplier < self.settings.row_share * 2.0**64
        return [stat * is_sampled for stat in stats]

    def _rounded(self, values: np.ndarray) -> np.ndarray:
        return np.rint(values / self.grain) * self.grain

    def _split(
        self, left: np.ndarray, right: np.ndarray, rng: np.random.Generator
    ) -> tuple[int, int] | None:
        """Find the best split from the left and right sums of each candidate.

        Return its feature and last left bin, or None if no split qualifies.
        """
        settings = self.settings
        n_features = left.shape[1]
        with np.errstate(divide="ignore", invalid="ignore"):
            scaled_mean_diff = (left[0] / left[-1] - right[0] / right[-1]) / (
                left[-1] + right[-1]
            )
            gains = left[-1] * right[-1] * scaled_mean_diff**2
        is_valid = np.minimum(left[1], right[1]) >= settings.min_child_weight
        is_valid &= gains >= settings.min_gain / self.total_weight
        n_sampled_features = math.ceil(settings.feature_share * n_features)
        is_valid[rng.permutation(n_features)[n_sampled_features:]] = False
        gains = np.where(is_valid, gains, 0)
        return np.unravel_index(gains.argmax(), gains.shape) if gains.any() else None


def _unbin_thresholds(tree: np.ndarray, edges: list[np.ndarray]) -> Iterator[tuple]:
    """Yield the tree's nodes with thresholds converted from bin indices to feature values."""
    for feature, first_bin, *rest in tree.tolist():
        yield feature, (
            0.0 if feature == LEAF else edges[feature][int(first_bin) - 1]
        ), *rest


def fit(
    rows: DataFrame,
    model: ModelInputs,
    id_column: str,
    settings: BoostingParams = BoostingParams(),
    seed: int = SEED,
) -> TreeEnsemble:
    """Fit on complete rows whose `split_name` is 'train', using 'val' rows for early stopping."""
    train_df, val_df = (
        model.complete(rows).filter(F.col("split_name") == x) for x in ("train", "val")
    )
    return Examples.of(train_df, model, id_column).grow(settings, seed, val_df)


def find_best_tree_count(
    losses: Iterable[float], patience: int = EARLY_STOPPING_ROUNDS
) -> int:
    """Return the lowest-loss tree count, stopping after `patience` rounds without improvement."""
    best_loss, best_count = math.inf, 0
    for n_trees, loss in enumerate(losses, start=1):
        if loss < best_loss:
            best_loss, best_count = loss, n_trees
        elif n_trees - best_count >= patience:
            break
    return best_count


def classify(rows: DataFrame, classifier: TreeEnsemble) -> DataFrame:
    """Add the columns `probability` (of class 1) and `prediction`."""
    scored_df = rows.withColumn("probability", sigmoid(classifier.margin()))
    return scored_df.withColumn(
        "prediction", (F.col("probability") > THRESHOLD).cast("int")
    )


def estimate(rows: DataFrame, regressor: TreeEnsemble) -> DataFrame:
    """Add the columns `log_worth_predicted` and `worth_predicted` (in millions)."""
    scored_df = rows.withColumn("log_worth_predicted", regressor.margin())
    return scored_df.withColumn("worth_predicted", F.expm1("log_worth_predicted"))
