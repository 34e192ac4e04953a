"""Model training and tuning queries. Artifacts are saved to a new folder on shared storage."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.jobs import study, train
from cohortlab.models import boosting, search, segments
from cohortlab.models.scaling import Projection, Scaler
from cohortlab.models.settings import BoostingParams
from cohortlab.models.validation import CrossValidation
from cohortlab.operators.features import CLASSIFIER, REGRESSOR, SEGMENTS, ModelInputs
from cohortlab.plans.inputs import encode_full_dataset, split_and_encode, job_paths
from cohortlab.sources import files, releases, schemas
from cohortlab.sources.tables import create_small_table
from cohortlab.workspace import new_folder, materialise_parquet


def train_models_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training with both hyperparameter searches and k selection, and return the metrics."""
    return train.run(spark, **job_paths(spark, data_dir, "run"))


def train_models_quick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training with default hyperparameters and four segments, and return the metrics."""
    return train.run(
        spark, **job_paths(spark, data_dir, "run"), options=train.QUICK_OPTIONS
    )


def modelling_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the modelling study and return test metrics, feature importances and segment quality."""
    return study.run(spark, **job_paths(spark, data_dir, "study"))


def _prepare_model_splits(
    spark: SparkSession, data_dir: str, model: ModelInputs
) -> DataFrame:
    df, _ = split_and_encode(spark, data_dir)
    return materialise_parquet(
        model.complete(df).select("record_id", "split_name", *model.columns), "coded"
    )


def _prepare_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = SEGMENTS.complete(encode_full_dataset(spark, data_dir))
    return materialise_parquet(df.select("record_id", *SEGMENTS.features), "coded")


def classifier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the classifier, and return each person's probability of being self-made."""
    df = _prepare_model_splits(spark, data_dir, CLASSIFIER)
    model = boosting.fit(df, CLASSIFIER, "record_id")
    releases.save_trees(
        spark, model, f"{new_folder(spark, 'fit')}/{schemas.CLASSIFIER_FILE}"
    )
    scored_df = boosting.classify(df, model)
    return scored_df.select(
        "record_id", "split_name", "self_made", "probability", "prediction"
    )


def regressor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the regressor, and return each person's predicted net worth."""
    df = _prepare_model_splits(spark, data_dir, REGRESSOR)
    model = boosting.fit(df, REGRESSOR, "record_id")
    releases.save_trees(
        spark, model, f"{new_folder(spark, 'fit')}/{schemas.REGRESSOR_FILE}"
    )
    return boosting.estimate(df, model).select(
        "record_id", "split_name", "log_worth", "log_worth_predicted", "worth_predicted"
    )


def _cross_validate(
    spark: SparkSession, data_dir: str, model: ModelInputs, metric: str
) -> DataFrame:
    df = _prepare_model_splits(spark, data_dir, model)
    (scores,) = CrossValidation.of_train_rows(df, model, "record_id").scores(
        [BoostingParams()]
    )
    return create_small_table(spark, enumerate(scores), f"fold int, {metric} double")


def classifier_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untuned classifier's ROC-AUC per fold from 5-fold CV on the training split."""
    return _cross_validate(spark, data_dir, CLASSIFIER, "roc_auc")


def regressor_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untuned regressor's R2 per fold from 5-fold CV on the training split."""
    return _cross_validate(spark, data_dir, REGRESSOR, "r2")


def _tune(
    spark: SparkSession, data_dir: str, model: ModelInputs, file_name: str
) -> DataFrame:
    df = _prepare_model_splits(spark, data_dir, model)
    output_dir = new_folder(spark, "tuning")
    search_result = search.tune(df, model, "record_id")
    files.write_json(
        spark, f"{output_dir}/best_settings.json", asdict(search_result.best)
    )
    best_model = boosting.fit(df, model, "record_id", search_result.best)
    releases.save_trees(spark, best_model, f"{output_dir}/{file_name}")
    return search_result.history


def classifier_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the classifier, refit and save the best model, and return the trial history."""
    return _tune(spark, data_dir, CLASSIFIER, schemas.CLASSIFIER_FILE)


def regressor_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regressor, refit and save the best model, and return the trial history."""
    return _tune(spark, data_dir, REGRESSOR, schemas.REGRESSOR_FILE)


def segments_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save four segments, and return assignments with squared distances to centroids."""
    df = _prepare_segment_features(spark, data_dir)
    segmenter = segments.fit(df, SEGMENTS.features, "record_id")
    releases.save_segmenter(spark, segmenter, new_folder(spark, "segments"))
    return segmenter.assign(df).select("record_id", "segment", "squared_distance")


def fitted_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's centroid, mean and median per segment chosen by `segment_count_search`.

    The result is empty with fewer than three distinct feature rows, as there is no candidate k.
    """
    df = _prepare_segment_features(spark, data_dir)
    segmenter, trials_df = segments.search_best_k(df, SEGMENTS.features, "record_id")
    centroid_rows = [
        (segment, feature, coordinate)
        for segment, centroid in enumerate(
            [] if trials_df.isEmpty() else segmenter.centres
        )
        for feature, coordinate in zip(SEGMENTS.features, centroid, strict=True)
    ]
    centroids_df = create_small_table(
        spark, centroid_rows, "segment int, feature string, centre double"
    )
    return F.broadcast(centroids_df).join(
        segmenter.profiles(df), ["segment", "feature"]
    )


def segment_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centroids, inertia and silhouette score for k from 2 to 10, flagging the best k."""
    _, trials_df = segments.search_best_k(
        _prepare_segment_features(spark, data_dir), SEGMENTS.features, "record_id"
    )
    return trials_df


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the first two principal components of the scaled segment features."""
    df = _prepare_segment_features(spark, data_dir)
    projection = Projection.fit(df, Scaler.fit(df, SEGMENTS.features))
    loading_rows = [
        (index + 1, feature, loading, projection.explained_ratios[index])
        for index, loadings in enumerate(projection.loadings)
        for feature, loading in zip(SEGMENTS.features, loadings, strict=True)
    ]
    schema = "component int, feature string, loading double, explained_ratio double"
    return create_small_table(spark, loading_rows, schema)


def segment_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each person onto the first two principal components, with their segment (k=4)."""
    df = _prepare_segment_features(spark, data_dir)
    return segments.fit(df, SEGMENTS.features, "record_id").scatter(df, "record_id")
