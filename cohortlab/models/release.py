"""A model release bundles the trained artifacts used for scoring: the encoder and three models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.labels import origin_label
from cohortlab.models import shapley
from cohortlab.models.segments import Segmenter
from cohortlab.models.trees import TreeEnsemble, sigmoid
from cohortlab.operators import evaluation, features
from cohortlab.operators.combining import join_summaries, union_by_name
from cohortlab.operators.encoding import Encoder
from cohortlab.operators.features import CLASSIFIER, REGRESSOR
from cohortlab.workspace import materialise, spread

RESPONSE_DECIMALS = 4
_ROUNDED_COLUMNS = (
    "probability",
    "log_worth_predicted",
    "worth_billion_usd",
    "silhouette",
)


def build_request_features(
    requests: DataFrame,
    countries: DataFrame,
    encoder: Encoder,
    spread_by: str = "request_id",
) -> DataFrame:
    """Build model features for valid requests, converting worth from billions to millions."""
    worth_millions = F.col("worth_billions") * features.MILLIONS_PER_BILLION
    features_df = features.derive_features(
        requests.withColumn("final_worth", worth_millions), countries
    )
    return encoder.transform(features_df, spread_by)


def round_responses(responses: DataFrame) -> DataFrame:
    """Round the numeric response columns. Apply this last so that no model gets rounded input."""
    columns_to_round = [name for name in _ROUNDED_COLUMNS if name in responses.columns]
    return responses.withColumns(
        {name: F.round(name, RESPONSE_DECIMALS) for name in columns_to_round}
    )


@dataclass(frozen=True)
class ModelRelease:
    """Trained models that add prediction columns to the output of `build_request_features`."""

    encoder: Encoder
    classifier: TreeEnsemble
    regressor: TreeEnsemble
    segmenter: Segmenter | None = None
    silhouette: float | None = None

    def with_origin(self, df: DataFrame) -> DataFrame:
        """Add classifier predictions. The class becomes the other models' `self_made` feature."""
        prediction = (F.col("_margin") > 0).cast("int")
        output_columns = {
            "probability": sigmoid(F.col("_margin")),
            "prediction": prediction,
            "label": origin_label(prediction),
            "self_made": prediction,
        }
        scored_df = df.withColumn("_margin", self.classifier.margin())
        return scored_df.withColumns(output_columns).drop("_margin")

    def with_worth(self, df: DataFrame) -> DataFrame:
        """Add the regressor's worth predictions. Call after `with_origin`."""
        scored_df = df.withColumn("log_worth_predicted", self.regressor.margin())
        worth_billions = features.to_billions(F.expm1("log_worth_predicted"))
        return scored_df.withColumn("worth_billion_usd", worth_billions)

    def with_segment(self, df: DataFrame) -> DataFrame:
        """Add the assigned segment and clustering metadata. Call after `with_origin`."""
        metadata_columns = {
            "n_clusters": F.lit(len(self.segmenter.centres)),
            "silhouette": F.lit(self.silhouette).cast("double"),
        }
        return (
            self.segmenter.assign(df)
            .drop("squared_distance")
            .withColumns(metadata_columns)
        )

    def with_replies(self, df: DataFrame) -> DataFrame:
        """Add predictions from all three models in a single pass, without a shuffle."""
        return self.with_segment(self.with_worth(self.with_origin(df)))

    def contributions(self, encoded_df: DataFrame, id_column: str) -> DataFrame:
        """Compute exact per-feature Shapley values for both tree models on encoded rows."""
        models = {CLASSIFIER.name: self.classifier, REGRESSOR.name: self.regressor}
        feature_columns = sorted({*self.classifier.features, *self.regressor.features})
        features_df = spread(
            materialise(encoded_df.select(id_column, *feature_columns)), id_column
        )
        return union_by_name(
            *[
                shapley.explain(features_df, model, name, id_column)
                for name, model in models.items()
            ]
        )

    def backtest(self, encoded_df: DataFrame, by: list[str]) -> DataFrame:
        """Evaluate both tree models on encoded rows; the regressor uses the true `self_made`."""
        required_columns = sorted(
            {*self.classifier.features, *self.regressor.features, "log_worth"}
        )
        scored_df = materialise(
            encoded_df.dropna(subset=required_columns).select(
                *by,
                "self_made",
                "log_worth",
                self.classifier.margin().alias("margin"),
                self.regressor.margin().alias("estimate"),
            )
        )
        # Round so that margins differing only by floating-point summation order count as ties.
        score = F.round("margin", 9)
        prediction = F.col("margin") > 0
        classifier_metrics = evaluation.classifier_metrics(
            scored_df, "self_made", score, by, prediction
        )
        regressor_metrics = evaluation.regressor_metrics(
            scored_df, "log_worth", "estimate", by
        )
        return join_summaries(classifier_metrics, regressor_metrics, by=by).select(
            *by,
            F.col("n_rows").alias("n_people"),
            "roc_auc",
            "accuracy",
            "f1",
            "mae",
            "rmse",
            "r2",
        )
