"""Batch scoring of a request log with a saved model release. Each job also writes `rejected`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.labels import probability_band
from cohortlab.models.release import (
    ModelRelease,
    build_request_features,
    round_responses,
)
from cohortlab.operators import requests as request_schema
from cohortlab.sources import releases, schemas
from cohortlab.sources.geography import read_countries
from cohortlab.sources.tables import read_path, write_table, write_tables
from cohortlab.workspace import run_concurrently, materialise, materialise_parquet

ALL_MODELS_ENDPOINT = "/predict"
SELF_MADE_ENDPOINT = "/predict/self-made"
WORTH_ENDPOINT = "/predict/worth"
SEGMENT_ENDPOINT = "/predict/cluster"
SINGLE_MODEL_ENDPOINTS = (SELF_MADE_ENDPOINT, WORTH_ENDPOINT, SEGMENT_ENDPOINT)

_ORIGIN_RESPONSE_COLUMNS = ("probability", "prediction", "label")
_WORTH_RESPONSE_COLUMNS = ("log_worth_predicted", "worth_billion_usd")
_SEGMENT_RESPONSE_COLUMNS = ("segment", "n_clusters", "silhouette")


def read_validated_requests(
    spark: SparkSession, requests: str, endpoint: str | None = None
) -> DataFrame:
    """Read, deduplicate and validate the request log, optionally filtering by `endpoint`."""
    log_df = read_path(spark, requests, schemas.SCORE_REQUESTS).select(
        *schemas.SCORE_REQUESTS.columns
    )
    filtered_df = log_df.filter(F.col("endpoint") == endpoint) if endpoint else log_df
    return request_schema.validate(filtered_df.distinct())


def route(spark: SparkSession, requests: str, output: str) -> DataFrame:
    """Validate without scoring: write typed `valid` rows and return all validation results."""
    validated_df = materialise(read_validated_requests(spark, requests))
    write_tables(
        spark,
        output,
        valid=lambda: request_schema.accepted(validated_df),
        rejected=lambda: request_schema.rejected(validated_df),
    )
    return validated_df.select(
        "request_id", "is_valid", "reasons", *request_schema.VALUE_COLUMNS
    )


def prepare_scoring_inputs(
    spark: SparkSession,
    release: str,
    requests: str,
    output: str,
    countries: str | None = None,
    endpoint: str | None = None,
) -> tuple[ModelRelease, DataFrame]:
    """Load the release once, quarantine invalid requests and build features for the valid ones."""
    model_release, countries_df, validated_df = run_concurrently(
        spark,
        lambda: releases.load(
            spark,
            release,
            with_segments=endpoint not in (SELF_MADE_ENDPOINT, WORTH_ENDPOINT),
        ),
        lambda: read_countries(spark, countries),
        lambda: _materialise_validated(
            read_validated_requests(spark, requests, endpoint)
        ),
    )
    write_table(request_schema.rejected(validated_df), output, "rejected")
    return model_release, build_request_features(
        request_schema.accepted(validated_df), countries_df, model_release.encoder
    )


def _materialise_validated(validated_df: DataFrame) -> DataFrame:
    """Materialise validation results and parsed values. Only rejected requests keep their body."""
    rejected_body = F.when(~F.col("is_valid"), F.col("body"))
    return materialise_parquet(
        validated_df.withColumn("body", rejected_body), "requests"
    )


def run(
    spark: SparkSession,
    release: str,
    requests: str,
    output: str,
    countries: str | None = None,
    endpoint: str | None = None,
) -> DataFrame:
    """Score every valid request with all three models and write `replies` as nested JSON Lines.

    If a single-model `endpoint` is given, score only its requests and write flat JSON Lines.
    """
    if endpoint and endpoint not in SINGLE_MODEL_ENDPOINTS:
        raise ValueError(
            f"The endpoint must be one of {', '.join(SINGLE_MODEL_ENDPOINTS)}"
        )
    model_release, encoded_df = prepare_scoring_inputs(
        spark, release, requests, output, countries, endpoint
    )
    responses_df = materialise(_build_responses(model_release, encoded_df, endpoint))
    write_table(
        responses_df if endpoint else _nest_responses(responses_df),
        output,
        "replies",
        kind="json",
    )
    return responses_df


def _build_responses(
    release: ModelRelease, encoded_df: DataFrame, endpoint: str | None
) -> DataFrame:
    if endpoint == SELF_MADE_ENDPOINT:
        scored_df = release.with_origin(encoded_df)
        columns = [
            *_ORIGIN_RESPONSE_COLUMNS,
            probability_band(F.col("probability")).alias("band"),
        ]
    elif endpoint == WORTH_ENDPOINT:
        scored_df = release.with_worth(release.with_origin(encoded_df))
        columns = [
            *_WORTH_RESPONSE_COLUMNS,
            F.col("prediction").alias("self_made_used"),
        ]
    elif endpoint == SEGMENT_ENDPOINT:
        scored_df = release.with_segment(release.with_origin(encoded_df))
        columns = _SEGMENT_RESPONSE_COLUMNS
    else:
        scored_df = release.with_replies(encoded_df)
        columns = (
            _ORIGIN_RESPONSE_COLUMNS
            + _WORTH_RESPONSE_COLUMNS
            + _SEGMENT_RESPONSE_COLUMNS
        )
    return round_responses(scored_df).select("request_id", *columns)


def _nest_responses(responses_df: DataFrame) -> DataFrame:
    return responses_df.select(
        "request_id",
        F.struct(*_ORIGIN_RESPONSE_COLUMNS).alias("self_made"),
        F.struct(
            *_WORTH_RESPONSE_COLUMNS, F.col("prediction").alias("selfMade_used")
        ).alias("worth"),
        F.struct(F.col("segment").alias("cluster"), "n_clusters", "silhouette").alias(
            "cluster"
        ),
    )
