"""K-fold cross-validation: each fold is scored by a model trained on all the other folds."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.models.boosting import Examples
from cohortlab.models.settings import BoostingParams
from cohortlab.operators import evaluation
from cohortlab.operators.features import ModelInputs
from cohortlab.operators.sampling import SEED
from cohortlab.operators.splitting import FOLDS, with_folds
from cohortlab.workspace import run_concurrently, materialise_parquet

# Each fit is a long chain of short stages, so run several concurrently to keep the cluster busy.
MAX_CONCURRENT_FITS = 10


class CrossValidation:
    """Evaluate hyperparameters on complete rows that have a `fold` column.

    The metric is ROC-AUC for binary targets and R2 otherwise.
    """

    def __init__(
        self,
        folds_df: DataFrame,
        inputs: ModelInputs,
        id_column: str,
        folds: int,
        seed: int = SEED,
    ):
        self._rows = materialise_parquet(
            folds_df.select(id_column, "fold", *inputs.columns), "folds"
        )
        self._model, self._seed = inputs, seed
        train_dfs = [self._rows.filter(F.col("fold") != fold) for fold in range(folds)]
        self._examples = self._run(
            [partial(Examples.of, df, inputs, id_column) for df in train_dfs]
        )

    @classmethod
    def of_train_rows(
        cls,
        df: DataFrame,
        inputs: ModelInputs,
        id_column: str,
        folds: int = FOLDS,
        seed: int = SEED,
    ) -> "CrossValidation":
        """Split the complete 'train' rows of a materialised table into folds.

        Folds are stratified by class for a classifier.
        """
        train_df = inputs.complete(df).filter(F.col("split_name") == "train")
        label = inputs.target if inputs.is_binary else None
        return cls(
            with_folds(train_df, id_column, label, folds, seed),
            inputs,
            id_column,
            folds,
            seed,
        )

    def scores(self, trials: Sequence[BoostingParams]) -> list[list[float | None]]:
        """Return the per-fold scores for each trial, with None where the metric is undefined."""
        folds = range(len(self._examples))
        results = iter(
            self._run(
                [
                    partial(self._score, params, fold)
                    for params in trials
                    for fold in folds
                ]
            )
        )
        return [[next(results) for _ in folds] for _ in trials]

    def _run(self, tasks: list) -> list:
        return run_concurrently(
            self._rows.sparkSession, *tasks, at_once=MAX_CONCURRENT_FITS
        )

    def _score(self, params: BoostingParams, fold: int) -> float | None:
        ensemble = self._examples[fold].grow(params, self._seed)
        target = self._model.target
        scored_df = self._rows.filter(F.col("fold") == fold).withColumn(
            "margin", ensemble.margin()
        )
        if self._model.is_binary:
            return (
                evaluation.classifier_metrics(scored_df, target, scored_df.margin, [])
                .first()
                .roc_auc
            )
        return evaluation.regressor_metrics(scored_df, target, "margin", []).first().r2
