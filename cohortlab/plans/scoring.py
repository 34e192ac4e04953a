"""Queries that validate and score requests using the model release saved in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.labels import segment_name
from cohortlab.jobs import score, train
from cohortlab.models import release, scenarios
from cohortlab.operators import features, requests
from cohortlab.operators.encoding import Encoder
from cohortlab.plans.inputs import countries, job_paths
from cohortlab.sources import releases, schemas
from cohortlab.workspace import new_folder


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.accepted(
        score.read_validated_requests(spark, schemas.SCORE_REQUESTS.path(data_dir))
    )


def _encode_requests(spark: SparkSession, data_dir: str, encoder: Encoder) -> DataFrame:
    return release.build_request_features(
        _read_valid_requests(spark, data_dir), countries(spark, data_dir), encoder
    )


def _scoring_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        "requests": schemas.SCORE_REQUESTS.path(data_dir),
        "countries": schemas.COUNTRIES.path(data_dir),
        "output": new_folder(spark, "scoring"),
    }


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request, returning its typed values if valid or failing fields if rejected."""
    return score.route(
        spark, schemas.SCORE_REQUESTS.path(data_dir), new_folder(spark, "requests")
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for valid requests using the saved encoder, with net worth in millions."""
    encoder = releases.load_vocabularies(spark, data_dir)
    encoded_df = _encode_requests(spark, data_dir, encoder)
    derived_columns = ["log_worth", "wealth_per_decade", "age_group", "continent"]
    return encoded_df.select(
        "request_id", "final_worth", "age", *derived_columns, *features.ENCODED_COLUMNS
    )


def unknown_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values in valid requests that are missing from the saved encoder's vocabularies."""
    requests_df = features.with_continent(
        _read_valid_requests(spark, data_dir), countries(spark, data_dir)
    )
    unknown_df = releases.load_vocabularies(spark, data_dir).unknown_values(
        requests_df, "received_at"
    )
    return unknown_df.withColumnRenamed("n_rows", "n_requests")


def score_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid request with all three models and return the combined responses."""
    return score.run(spark, data_dir, **_scoring_paths(spark, data_dir))


def score_self_made(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of being self-made for requests to the self-made endpoint."""
    return score.run(
        spark,
        data_dir,
        **_scoring_paths(spark, data_dir),
        endpoint=score.SELF_MADE_ENDPOINT
    )


def score_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict net worth for requests to the worth endpoint."""
    return score.run(
        spark,
        data_dir,
        **_scoring_paths(spark, data_dir),
        endpoint=score.WORTH_ENDPOINT
    )


def score_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the wealth segment for requests to the segment endpoint."""
    return score.run(
        spark,
        data_dir,
        **_scoring_paths(spark, data_dir),
        endpoint=score.SEGMENT_ENDPOINT
    )


def segment_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's name, valid request count and mean predictions."""
    saved_release = releases.load_tables(spark, data_dir)
    encoded_df = _encode_requests(spark, data_dir, saved_release.encoder)
    return (
        saved_release.with_replies(encoded_df)
        .groupBy("segment")
        .agg(
            segment_name(F.col("segment")).alias("segment_name"),
            F.count("*").alias("n_requests"),
            F.avg("probability").alias("mean_probability"),
            F.avg("worth_billions").alias("mean_stated_billions"),
            F.avg("worth_billion_usd").alias("mean_expected_billions"),
        )
    )


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a grid of net worth, age and gender for the most frequent category and country."""
    saved_release = releases.load_tables(spark, data_dir)
    return scenarios.scenario_grid(
        _read_valid_requests(spark, data_dir), saved_release, countries(spark, data_dir)
    )


def age_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how predictions for all valid requests change as the input age varies."""
    saved_release = releases.load_tables(spark, data_dir, with_segments=False)
    encoded_df = _encode_requests(spark, data_dir, saved_release.encoder)
    return scenarios.age_sensitivity(encoded_df, saved_release)


def train_reload_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save, then score valid requests from the saved release alone, without rounding."""
    training_paths = job_paths(spark, data_dir, "run")
    train.run(spark, **training_paths, options=train.QUICK_OPTIONS)
    saved_release, encoded_df = score.prepare_scoring_inputs(
        spark, training_paths["output"], **_scoring_paths(spark, data_dir)
    )
    prediction_columns = [
        "probability",
        "prediction",
        "log_worth_predicted",
        "worth_billion_usd",
        "segment",
    ]
    return saved_release.with_replies(encoded_df).select(
        "request_id", "log_worth", *prediction_columns
    )
