"""Hyperparameter search for boosted trees, with full cross-validation of every trial."""

import math
from dataclasses import asdict, dataclass
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortlab.models.settings import BoostingParams
from cohortlab.models.validation import CrossValidation
from cohortlab.operators.features import ModelInputs
from cohortlab.operators.sampling import SEED
from cohortlab.operators.splitting import FOLDS
from cohortlab.sources.tables import create_small_table

DEFAULT_TRIALS = 40

# Hyperparameter columns in the trial history. The trees have no L1/L2 penalties, so those are null.
_HISTORY_PARAM_TYPES = {
    "n_trees": "int",
    "max_depth": "int",
    "learning_rate": "double",
    "row_share": "double",
    "feature_share": "double",
    "min_child_weight": "int",
    "l1_penalty": "double",
    "l2_penalty": "double",
}
_BINARY_HISTORY_PARAM_TYPES = {"min_gain": "double", "positive_weight": "double"}


@dataclass(frozen=True)
class ParamRange:
    """The search range of a hyperparameter. Integer bounds produce integer values."""

    low: float
    high: float
    log: bool = False

    def at(self, fraction: float) -> float:
        is_integer = isinstance(self.low, int)
        low, high = self.low, self.high + is_integer
        value = (
            low * (high / low) ** fraction
            if self.log
            else low + (high - low) * fraction
        )
        return min(int(value) if is_integer else float(value), self.high)


# Default search space for each model.
CLASSIFIER_SPACE = {
    "n_trees": ParamRange(100, 500),
    "max_depth": ParamRange(3, 8),
    "learning_rate": ParamRange(0.01, 0.3, log=True),
    "row_share": ParamRange(0.6, 1.0),
    "feature_share": ParamRange(0.5, 1.0),
    "min_child_weight": ParamRange(1, 10),
    "min_gain": ParamRange(0.0, 0.5),
    "positive_weight": ParamRange(0.5, 3.0),
}
REGRESSOR_SPACE = {
    "n_trees": ParamRange(100, 600),
    "max_depth": ParamRange(3, 9),
    "learning_rate": ParamRange(0.01, 0.3, log=True),
    "row_share": ParamRange(0.6, 1.0),
    "feature_share": ParamRange(0.5, 1.0),
    "min_child_weight": ParamRange(1, 10),
}


@dataclass(frozen=True)
class Trial:
    """One hyperparameter configuration and its score on each fold."""

    settings: BoostingParams
    fold_scores: list[float | None]

    @property
    def cv_score(self) -> float | None:
        """The mean fold score, or None if any fold score is None."""
        return None if None in self.fold_scores else fmean(self.fold_scores)


@dataclass(frozen=True)
class SearchResult:
    """The best hyperparameters and a `history` DataFrame with one row per trial."""

    best: BoostingParams
    history: DataFrame


def tune(
    df: DataFrame,
    model: ModelInputs,
    id_column: str,
    trials: int = DEFAULT_TRIALS,
    folds: int = FOLDS,
    seed: int = SEED,
    space: dict[str, ParamRange] | None = None,
) -> SearchResult:
    """Tune hyperparameters on a materialised DataFrame's 'train' rows that have no missing values.

    Classifiers are scored by ROC-AUC on stratified folds, and regressors by R2 on unstratified
    folds. The search runs `trials` times `folds` distributed fits.
    """
    if trials < 1:
        raise ValueError("A search needs at least one trial")
    space = space or (CLASSIFIER_SPACE if model.is_binary else REGRESSOR_SPACE)
    candidates = sample_latin_hypercube(space, trials, seed)
    cv = CrossValidation.of_train_rows(df, model, id_column, folds, seed)
    results = list(map(Trial, candidates, cv.scores(candidates)))
    # Ties go to the earliest trial.
    best = max(
        results,
        key=lambda trial: -math.inf if trial.cv_score is None else trial.cv_score,
    )
    param_types = (
        _HISTORY_PARAM_TYPES | _BINARY_HISTORY_PARAM_TYPES
        if model.is_binary
        else _HISTORY_PARAM_TYPES
    )
    return SearchResult(
        best.settings, _history(df.sparkSession, results, best, param_types)
    )


def sample_latin_hypercube(
    space: dict[str, ParamRange], n_samples: int, seed: int = SEED
) -> list[BoostingParams]:
    """Draw a seeded Latin hypercube sample, stratifying and shuffling each range independently."""
    rng = np.random.default_rng(seed % 2**64)
    unit_samples = {
        name: (rng.permutation(n_samples) + rng.random(n_samples)) / n_samples
        for name in space
    }
    return [
        BoostingParams(
            **{
                name: param_range.at(unit_samples[name][trial])
                for name, param_range in space.items()
            }
        )
        for trial in range(n_samples)
    ]


def _history(
    spark: SparkSession, trials: list[Trial], best: Trial, param_types: dict
) -> DataFrame:
    rows = [
        (
            i,
            *map(asdict(trial.settings).get, param_types),
            trial.fold_scores,
            trial.cv_score,
            trial is best,
        )
        for i, trial in enumerate(trials)
    ]
    param_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in param_types.items()
    )
    result_schema = "fold_scores array<double>, cv_score double, is_best boolean"
    return create_small_table(
        spark, rows, f"trial int, {param_schema}, {result_schema}"
    )
