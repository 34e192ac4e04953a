"""Modelling study: tune, evaluate and explain both tree models, and select and profile segments.

Unlike a training run, this job does not save a release and fits the encoder on the full dataset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.jobs import train
from cohortlab.jobs.train import TrainingOptions
from cohortlab.models import boosting, shapley
from cohortlab.models.trees import TreeEnsemble
from cohortlab.operators import evaluation, splitting
from cohortlab.operators.encoding import Encoder
from cohortlab.operators.features import CLASSIFIER, REGRESSOR
from cohortlab.roles import PEOPLE
from cohortlab.sources.tables import write_table
from cohortlab.workspace import run_concurrently, materialise, spread

_SPLIT_KEY = ["split_name"]


def run(
    spark: SparkSession,
    people: str,
    output: str,
    countries: str | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Write the study tables and return test metrics, feature importances and cluster metrics."""
    features_df = train.feature_table(spark, people, countries, output)
    encoder = Encoder.fit(features_df)
    encoded_df = materialise(
        encoder.transform(features_df, PEOPLE.id).drop("age_group", *encoder.fields)
    )
    classifier_metrics, regressor_metrics, cluster_metrics = run_concurrently(
        spark,
        lambda: _study_classifier(encoded_df, options, output),
        lambda: _study_regressor(encoded_df, options, output),
        lambda: _study_segments(encoded_df, options, output),
    )
    metrics = {
        "classifier": {"test": classifier_metrics},
        "regressor": {"test": regressor_metrics},
        "clusterer": cluster_metrics,
    }
    return train.write_metrics(spark, metrics, output)


def _study_classifier(
    encoded_df: DataFrame, options: TrainingOptions, output: str
) -> dict:
    label_col = CLASSIFIER.target
    split_fractions = options.val_share, options.test_share
    split_df = splitting.stratified_split(
        CLASSIFIER.complete(encoded_df),
        PEOPLE.id,
        label_col,
        *split_fractions,
        options.seed,
    )
    model = train.fit_trees(split_df, CLASSIFIER, options, output)
    predictions_df = materialise(
        boosting.classify(split_df.filter(F.col("split_name") == "test"), model)
    )
    confusion_df = evaluation.confusion_counts(
        predictions_df, label_col, "probability", _SPLIT_KEY
    )
    write_table(splitting.class_balance(split_df, label_col), output, "clf_splits")
    write_table(
        evaluation.class_report(confusion_df, _SPLIT_KEY), output, "class_report"
    )
    write_table(
        evaluation.confusion_cells(confusion_df, _SPLIT_KEY), output, "confusion_matrix"
    )
    importances = _explain_model(predictions_df, model, CLASSIFIER.name, output)
    return train.evaluate_classifier(predictions_df)["test"] | importances


def _study_regressor(
    encoded_df: DataFrame, options: TrainingOptions, output: str
) -> dict:
    split_fractions = options.val_share, options.test_share
    split_df = splitting.plain_split(
        REGRESSOR.complete(encoded_df), PEOPLE.id, *split_fractions, options.seed
    )
    model = train.fit_trees(split_df, REGRESSOR, options, output)
    predictions_df = materialise(
        boosting.estimate(split_df.filter(F.col("split_name") == "test"), model)
    )
    scatter_df = evaluation.actual_vs_predicted(
        predictions_df, PEOPLE.id, REGRESSOR.target, "log_worth_predicted", _SPLIT_KEY
    )
    write_table(splitting.class_balance(split_df, PEOPLE.outcome), output, "reg_splits")
    write_table(scatter_df, output, "actual_vs_predicted")
    importances = _explain_model(predictions_df, model, REGRESSOR.name, output)
    return train.evaluate_regressor(predictions_df)["test"] | importances


def _explain_model(
    test_df: DataFrame, model: TreeEnsemble, model_name: str, output: str
) -> dict:
    contributions_df = shapley.explain(
        spread(test_df, PEOPLE.id), model, model_name, PEOPLE.id
    )
    saved_df = write_table(contributions_df, output, f"{model_name}_contributions")
    importances = dict(
        shapley.importance(saved_df).select("feature", "importance").collect()
    )
    return {
        f"importance_{feature}": importances.get(feature) for feature in model.features
    }


def _study_segments(
    encoded_df: DataFrame, options: TrainingOptions, output: str
) -> dict:
    segmenter, cluster_metrics = train.fit_segments(encoded_df, options, output)
    write_table(segmenter.scatter(encoded_df, PEOPLE.id), output, "segment_scatter")
    write_table(segmenter.profiles(encoded_df), output, "segment_profiles")
    return cluster_metrics
