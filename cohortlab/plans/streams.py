"""Queries that run a streaming job over a full input table and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.plans.inputs import job_paths
from cohortlab.sources import schemas
from cohortlab.streaming import monitoring, people, scoring
from cohortlab.workspace import new_folder


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated requests, each either scored for its endpoint or rejected."""
    requests_path = schemas.SCORE_REQUESTS.path(data_dir)
    countries_path = schemas.COUNTRIES.path(data_dir)
    return scoring.serve(
        spark, data_dir, requests_path, new_folder(spark, "stream"), countries_path
    )


def stream_clean_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated people records."""
    return people.clean(
        spark, schemas.PEOPLE.path(data_dir), new_folder(spark, "stream")
    )


def stream_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of people and total wealth per country."""
    return people.country_totals(spark, **job_paths(spark, data_dir, "stream"))


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected requests per hour and endpoint."""
    requests_path = schemas.SCORE_REQUESTS.path(data_dir)
    return monitoring.request_counts(spark, requests_path, new_folder(spark, "stream"))


def stream_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and error metrics per candidate model, split and day."""
    predictions_path = schemas.HOLDOUT_PREDICTIONS.path(data_dir)
    return monitoring.daily_metrics(
        spark, predictions_path, new_folder(spark, "stream")
    )
