"""Score incoming requests with Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.jobs import score
from cohortlab.models.release import build_request_features, round_responses
from cohortlab.operators import requests as request_schema
from cohortlab.operators.combining import union_by_name
from cohortlab.sources import releases, schemas
from cohortlab.sources.geography import read_countries
from cohortlab.streaming.plumbing import (
    BYTES_PER_BATCH,
    BatchTable,
    run_micro_batches,
    read_stream,
    deduplicate_stream,
)

# Maps each response field to the endpoints that return it.
ENDPOINTS_BY_FIELD = {
    "probability": (score.ALL_MODELS_ENDPOINT, score.SELF_MADE_ENDPOINT),
    "prediction": (
        score.ALL_MODELS_ENDPOINT,
        score.SELF_MADE_ENDPOINT,
        score.WORTH_ENDPOINT,
    ),
    "log_worth_predicted": (score.ALL_MODELS_ENDPOINT, score.WORTH_ENDPOINT),
    "worth_billion_usd": (score.ALL_MODELS_ENDPOINT, score.WORTH_ENDPOINT),
    "segment": (score.ALL_MODELS_ENDPOINT, score.SEGMENT_ENDPOINT),
}
ENDPOINTS = (score.ALL_MODELS_ENDPOINT, *score.SINGLE_MODEL_ENDPOINTS)


def serve(
    spark: SparkSession,
    release: str,
    requests: str,
    output: str,
    countries: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Score each new request once into `replies`; route invalid ones to `rejected`.

    Rejected rows include the body and reasons. Returns the outcome of every request so far.
    """
    model_release = releases.load(spark, release)
    country_lookup = read_countries(spark, countries)
    requests_df = read_stream(spark, requests, schemas.SCORE_REQUESTS, bytes_per_batch)
    is_known_endpoint = F.col("endpoint").isin(*ENDPOINTS)
    validated_df = request_schema.validate(
        deduplicate_stream(requests_df, ["request_id"])
    ).withColumns(
        {
            "is_valid": is_known_endpoint & F.col("is_valid"),
            "reasons": F.when(is_known_endpoint, F.col("reasons")).otherwise(
                "endpoint"
            ),
        }
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        features_df = build_request_features(
            request_schema.accepted(batch_df), country_lookup, model_release.encoder
        )
        return round_responses(model_release.with_replies(features_df)).select(
            "request_id",
            "endpoint",
            *[
                F.when(F.col("endpoint").isin(*endpoints), F.col(name)).alias(name)
                for name, endpoints in ENDPOINTS_BY_FIELD.items()
            ],
        )

    replies_table = BatchTable(f"{output}/replies", score_batch(validated_df).schema)
    rejected_table = BatchTable(
        f"{output}/rejected", request_schema.rejected(validated_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            rejected_table.write(request_schema.rejected(batch_df), batch_id)
            replies_table.write(score_batch(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    run_micro_batches(
        validated_df, f"{output}/checkpoints/replies", "append", write_batch
    )
    return union_by_name(
        replies_table.read(spark).withColumns(
            {"status": F.lit("scored"), "reasons": F.lit("")}
        ),
        rejected_table.read(spark).withColumn("status", F.lit("rejected")),
    ).select("request_id", "endpoint", "status", "reasons", *ENDPOINTS_BY_FIELD)
