"""Evaluation and explainability queries for candidate models, the saved release and clusterings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.models import shapley
from cohortlab.operators import cluster_quality, evaluation
from cohortlab.operators.encoding import Encoder
from cohortlab.plans.inputs import feature_table
from cohortlab.sources import releases, schemas
from cohortlab.sources.tables import read_table

_PER_SPLIT = ["candidate", "split_name"]
_CLASSES = ("self_made", "probability")
_ESTIMATES = ("log_worth", "log_worth_predicted")


def _read_classifier_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, schemas.HOLDOUT_PREDICTIONS)
    valid_df = predictions.filter(evaluation.is_valid_classification(*_CLASSES))
    return valid_df.select("prediction_id", *_PER_SPLIT, *_CLASSES).distinct()


def _read_regressor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, schemas.HOLDOUT_PREDICTIONS)
    valid_df = predictions.filter(evaluation.is_valid_regression(*_ESTIMATES))
    return valid_df.select("prediction_id", *_PER_SPLIT, *_ESTIMATES).distinct()


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC, accuracy, precision, recall and F1 per candidate and split."""
    df = _read_classifier_predictions(spark, data_dir)
    metrics = evaluation.classifier_metrics(
        df, "self_made", F.col("probability"), _PER_SPLIT
    )
    return metrics.drop(*evaluation.CONFUSION_COLUMNS)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC-AUC per candidate and split using sketches, without ranking predictions."""
    return evaluation.approx_roc_auc(
        _read_classifier_predictions(spark, data_dir), *_CLASSES, _PER_SPLIT
    )


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per candidate and split."""
    counts = evaluation.confusion_counts(
        _read_classifier_predictions(spark, data_dir), *_CLASSES, _PER_SPLIT
    )
    return evaluation.confusion_cells(counts, _PER_SPLIT)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and averaged precision, recall, F1 and support per candidate and split."""
    counts = evaluation.confusion_counts(
        _read_classifier_predictions(spark, data_dir), *_CLASSES, _PER_SPLIT
    )
    return evaluation.class_report(counts, _PER_SPLIT)


def regressor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per candidate and split, on the log and original scales."""
    return evaluation.regressor_metrics(
        _read_regressor_predictions(spark, data_dir), *_ESTIMATES, _PER_SPLIT
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted test values per candidate, with chart axis limits and R2."""
    test_df = _read_regressor_predictions(spark, data_dir).filter(
        F.col("split_name") == "test"
    )
    return evaluation.actual_vs_predicted(
        test_df, "prediction_id", *_ESTIMATES, ["candidate"]
    )


def _encode_people(spark: SparkSession, data_dir: str, encoder: Encoder) -> DataFrame:
    return encoder.transform(feature_table(spark, data_dir), "record_id")


def saved_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the saved classifier and regressor on the current dataset, by continent."""
    release = releases.load_tables(spark, data_dir, with_segments=False)
    return release.backtest(
        _encode_people(spark, data_dir, release.encoder), ["continent"]
    )


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values per person and feature for both saved models."""
    release = releases.load_tables(spark, data_dir, with_segments=False)
    return release.contributions(
        _encode_people(spark, data_dir, release.encoder), "record_id"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved models' features by mean absolute Shapley value over the full dataset."""
    return shapley.importance(feature_contributions(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and median per saved segment on the current dataset."""
    encoded_df = _encode_people(
        spark, data_dir, releases.load_vocabularies(spark, data_dir)
    )
    return releases.load_segments(spark, data_dir).profiles(encoded_df)


def segment_quality_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster quality metrics for the saved segments on the current dataset."""
    encoded_df = _encode_people(
        spark, data_dir, releases.load_vocabularies(spark, data_dir)
    )
    quality = releases.load_segments(spark, data_dir).quality(encoded_df, "record_id")
    return quality.withColumnRenamed("n_points", "n_people")


def _read_labelled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = read_table(spark, data_dir, schemas.EMBEDDINGS)
    return cluster_quality.filter_valid_points(
        embeddings, "vec_id", "embedding", "label"
    )


def davies_bouldin_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin index of the labelled embeddings."""
    return cluster_quality.davies_bouldin(_read_labelled_embeddings(spark, data_dir))


def silhouette_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette score of the labelled embeddings."""
    return cluster_quality.silhouette(_read_labelled_embeddings(spark, data_dir))
