"""Streaming metrics for scoring requests and logged predictions.

Hourly and daily buckets use UTC, regardless of the session time zone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import evaluation
from cohortlab.operators import requests as request_schema
from cohortlab.sources import schemas
from cohortlab.streaming.plumbing import (
    BYTES_PER_BATCH,
    read_stream,
    upsert_into,
    deduplicate_stream,
)

_HOUR, _DAY = 3600, 86400


def request_counts(
    spark: SparkSession,
    requests: str,
    output: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Upsert valid and rejected request counts per hour and endpoint into `request_counts`."""
    requests_df = read_stream(spark, requests, schemas.SCORE_REQUESTS, bytes_per_batch)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / _HOUR) * _HOUR)
    has_invalid_body = F.col("reasons") == request_schema.INVALID_BODY_REASON
    counts_df = (
        request_schema.validate(deduplicate_stream(requests_df, ["request_id"]))
        .groupBy(hour.alias("hour_start"), "endpoint")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if("is_valid").alias("n_valid"),
            F.count_if(has_invalid_body).alias("n_unreadable"),
            F.count_if(~F.col("is_valid") & ~has_invalid_body).alias("n_bad_fields"),
        )
    )
    return upsert_into(
        counts_df, output, "request_counts", key=["hour_start", "endpoint"]
    )


def daily_metrics(
    spark: SparkSession,
    predictions: str,
    output: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Upsert accuracy, MAE and RMSE per candidate, split and day into `daily_metrics`."""
    predictions_df = read_stream(
        spark, predictions, schemas.HOLDOUT_PREDICTIONS, bytes_per_batch
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds("logged_at") / _DAY))
    is_correct = (F.col("probability") > evaluation.THRESHOLD) == (
        F.col("self_made") == 1
    )
    correct_flag = F.when(
        evaluation.is_valid_classification("self_made", "probability"),
        is_correct.cast("int"),
    )
    actual = F.when(
        evaluation.is_valid_regression("log_worth", "log_worth_predicted"),
        F.col("log_worth"),
    )
    mae, rmse = evaluation.mean_errors(actual, F.col("log_worth_predicted"))
    metrics_df = (
        deduplicate_stream(predictions_df, ["prediction_id"])
        .groupBy("candidate", "split_name", day.alias("log_date"))
        .agg(
            F.count(correct_flag).alias("n_classified"),
            F.avg(correct_flag).alias("accuracy"),
            F.count(actual).alias("n_estimated"),
            mae.alias("mae"),
            rmse.alias("rmse"),
        )
    )
    return upsert_into(
        metrics_df, output, "daily_metrics", key=["candidate", "split_name", "log_date"]
    )
