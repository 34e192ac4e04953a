"""Training job: fit the classifier, regressor and clusterer on raw data and save them for scoring."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.jobs import ingest
from cohortlab.models import boosting, search, segments
from cohortlab.models.release import ModelRelease
from cohortlab.models.segments import Segmenter
from cohortlab.models.settings import BoostingParams
from cohortlab.models.trees import TreeEnsemble
from cohortlab.operators import evaluation, features, splitting
from cohortlab.operators.cleaning import Cleaning
from cohortlab.operators.encoding import Encoder
from cohortlab.operators.features import CLASSIFIER, REGRESSOR, SEGMENTS, ModelInputs
from cohortlab.operators.sampling import SEED
from cohortlab.roles import PEOPLE
from cohortlab.sources import releases
from cohortlab.sources.geography import read_countries
from cohortlab.sources.tables import create_small_table, write_table
from cohortlab.workspace import run_concurrently, materialise, materialise_parquet

log = logging.getLogger(__name__)

_HOLDOUT_SPLITS = ("val", "test")
_SPLIT_KEY = ["split_name"]


@dataclass(frozen=True)
class TrainingOptions:
    """Training run options. If `k` is None, the segment count is selected by silhouette score."""

    trials: int = search.DEFAULT_TRIALS
    folds: int = splitting.FOLDS
    seed: int = SEED
    val_share: float = splitting.HOLDOUT_FRACTION
    test_share: float = splitting.HOLDOUT_FRACTION
    skip_tuning: bool = False
    k: int | None = None


QUICK_OPTIONS = TrainingOptions(skip_tuning=True, k=segments.DEFAULT_SEGMENT_COUNT)


def run(
    spark: SparkSession,
    people: str,
    output: str,
    countries: str | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train, evaluate and save the models. Return one row per model, split and metric.

    The encoder and tree models are fitted on the train split. Segmentation is descriptive rather
    than predictive, so it is fitted on all splits.
    """
    start_time = time.monotonic()
    split_df = splitting.stratified_split(
        feature_table(spark, people, countries, output),
        PEOPLE.id,
        PEOPLE.outcome,
        options.val_share,
        options.test_share,
        options.seed,
    )
    encoder = Encoder.fit(split_df.filter(F.col("split_name") == "train"))
    encoded_df = materialise_parquet(
        encoder.transform(split_df, PEOPLE.id).drop("age_group", *encoder.fields),
        "coded",
    )

    def train_classifier() -> tuple[TreeEnsemble, dict]:
        model = fit_trees(encoded_df, CLASSIFIER, options, output)
        return model, evaluate_classifier(
            boosting.classify(_get_holdout_rows(encoded_df, CLASSIFIER), model)
        )

    def train_regressor() -> tuple[TreeEnsemble, dict]:
        model = fit_trees(encoded_df, REGRESSOR, options, output)
        return model, evaluate_regressor(
            boosting.estimate(_get_holdout_rows(encoded_df, REGRESSOR), model)
        )

    (
        (classifier, classifier_metrics),
        (regressor, regressor_metrics),
        (segmenter, cluster_metrics),
    ) = run_concurrently(
        spark,
        train_classifier,
        train_regressor,
        lambda: fit_segments(encoded_df, options, output),
    )
    release = ModelRelease(
        encoder, classifier, regressor, segmenter, cluster_metrics["silhouette"]
    )
    metrics = {
        "classifier": classifier_metrics,
        "regressor": regressor_metrics,
        "clusterer": cluster_metrics,
    }
    releases.save_run(spark, release, metrics, output)
    log.info("Saved the run to %s after %.1f s", output, time.monotonic() - start_time)
    return write_metrics(spark, metrics, output)


def feature_table(
    spark: SparkSession, people: str, countries: str | None, output: str
) -> DataFrame:
    """Load, validate and clean the people table, write the cleaning audit, and derive features."""
    raw_df = ingest.load_people(spark, people, output)
    country_lookup = read_countries(spark, countries)
    return features.derive_features(
        ingest.materialise_and_audit(Cleaning(raw_df), features.FEATURE_INPUTS, output),
        country_lookup,
    )


def fit_trees(
    df: DataFrame, model: ModelInputs, options: TrainingOptions, output: str
) -> TreeEnsemble:
    """Fit a tree ensemble. Unless `skip_tuning` is set, tune first and write the trial history."""
    params = BoostingParams()
    if not options.skip_tuning:
        tuning_result = search.tune(
            df, model, PEOPLE.id, options.trials, options.folds, options.seed
        )
        write_table(tuning_result.history, output, f"{model.name}_trials")
        params = tuning_result.best
    log.info("Fitting %s with %s", model.name, params)
    return boosting.fit(df, model, PEOPLE.id, params, options.seed)


def fit_segments(
    df: DataFrame, options: TrainingOptions, output: str
) -> tuple[Segmenter, dict]:
    """Fit and evaluate the segmenter on complete rows. Searching for k writes `segment_counts`."""
    complete_df = SEGMENTS.complete(df)
    feature_cols = SEGMENTS.features
    if options.k is None:
        segmenter, trials_df = segments.search_best_k(
            complete_df, feature_cols, PEOPLE.id, seed=options.seed
        )
        write_table(trials_df, output, "segment_counts")
    else:
        segmenter = segments.fit(
            complete_df, feature_cols, PEOPLE.id, options.k, options.seed
        )
    metrics_row = segmenter.quality(complete_df, PEOPLE.id, options.seed).first()
    return segmenter, {name: metrics_row[name] for name in evaluation.CLUSTER_METRICS}


def _get_holdout_rows(df: DataFrame, model: ModelInputs) -> DataFrame:
    return model.complete(df).filter(F.col("split_name").isin(*_HOLDOUT_SPLITS))


def _collect_metrics_by_split(
    metrics_df: DataFrame, metric_names: tuple[str, ...]
) -> dict[str, dict]:
    metrics_by_split = {row.split_name: row.asDict() for row in metrics_df.collect()}
    return {
        split: {
            name: metrics_by_split.get(split, {}).get(name) for name in metric_names
        }
        for split in _HOLDOUT_SPLITS
    }


def evaluate_classifier(predictions_df: DataFrame) -> dict[str, dict]:
    """Return the metrics, classification report and confusion matrix for each holdout split."""
    label_col = CLASSIFIER.target
    metrics_df = materialise(
        evaluation.classifier_metrics(
            predictions_df, label_col, F.col("probability"), _SPLIT_KEY
        )
    )
    results = _collect_metrics_by_split(metrics_df, evaluation.CLASSIFIER_METRICS)
    for counts in metrics_df.collect():
        matrix = [
            [counts[name] for name in row] for row in evaluation.CONFUSION_MATRIX_LAYOUT
        ]
        results[counts.split_name]["confusion_matrix"] = matrix
    for report_row in evaluation.class_report(metrics_df, _SPLIT_KEY).collect():
        row_metrics = report_row.asDict()
        report = results[row_metrics.pop("split_name")].setdefault(
            "classification_report", {}
        )
        report[row_metrics.pop("report_row")] = row_metrics
    return results


def evaluate_regressor(predictions_df: DataFrame) -> dict[str, dict]:
    """Return error metrics for each holdout split, on the log scale and in currency units."""
    metrics_df = evaluation.regressor_metrics(
        predictions_df, REGRESSOR.target, "log_worth_predicted", _SPLIT_KEY
    )
    return _collect_metrics_by_split(metrics_df, evaluation.REGRESSOR_METRICS)


def write_metrics(spark: SparkSession, metrics: dict, output: str) -> DataFrame:
    """Flatten the scalar metrics and write them to the `metrics` table in long format."""
    rows = [
        (model, split, name, None if value is None else float(value))
        for model, splits in (
            metrics | {"clusterer": {"full": metrics["clusterer"]}}
        ).items()
        for split, split_metrics in splits.items()
        for name, value in split_metrics.items()
        if not isinstance(value, list | dict)
    ]
    schema = "model_name string, split_name string, metric string, metric_value double"
    return write_table(create_small_table(spark, rows, schema), output, "metrics")
