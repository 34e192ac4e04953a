"""Hyperparameters for gradient-boosted trees."""

from dataclasses import dataclass

# Stop training after this many consecutive trees fail to reduce the validation loss.
EARLY_STOPPING_ROUNDS = 20


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. The defaults apply when tuning is skipped."""

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.2
    # Fraction of rows sampled per tree, and fraction of features sampled per node.
    row_share: float = 1.0
    feature_share: float = 1.0
    # Minimum number of rows in each child of a split.
    min_child_weight: int = 10
    # Minimum squared-error reduction to split the root; scaled proportionally for other nodes.
    min_gain: float = 0.0
    # Weight of the positive class relative to the negative class.
    positive_weight: float = 1.0
