"""Audits of past training runs, based on a table with one row per file in each run directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions import json_text
from cohortlab.operators.evaluation import (
    CLASSIFIER_METRICS,
    CLUSTER_METRICS,
    REGRESSOR_METRICS,
)
from cohortlab.operators.features import MODELS
from cohortlab.sources.schemas import MANIFEST_FILE, METRICS_FILE, RUN_ARTIFACTS

ALL_METRICS = (*CLASSIFIER_METRICS, *REGRESSOR_METRICS, *CLUSTER_METRICS)


def check_artifacts(run_files_df: DataFrame) -> DataFrame:
    """Check that each run has all the artifacts required for serving, and list any missing."""
    missing_exprs = [
        F.when(~F.bool_or(F.col("file_name") == name), name) for name in RUN_ARTIFACTS
    ]
    missing_files = F.concat_ws(",", *missing_exprs)
    return run_files_df.groupBy("run_id").agg(
        F.when(missing_files == "", "ok").otherwise("unavailable").alias("status"),
        missing_files.alias("missing_files"),
        F.count("*").alias("n_files"),
        F.max("written_at").alias("last_written"),
    )


def check_manifests(run_files_df: DataFrame) -> DataFrame:
    """Return the feature list and validation status for each manifest and model.

    The status flags unreadable manifests, missing lists, target leakage and lists that differ
    from the expected features.
    """
    manifests_df = run_files_df.filter(F.col("file_name") == MANIFEST_FILE)
    document = F.col("document")
    features_df = json_text.with_json_object(
        manifests_df, "document", F.col("file_text")
    ).withColumns(
        {
            model.name: json_text.as_string_array(
                json_text.get_json_field(document, model.name)
            )
            for model in MODELS
        }
    )
    results = []
    for model in MODELS:
        features = F.col(model.name)
        status = (
            F.when(document.isNull(), "unreadable")
            .when(features.isNull(), "absent")
            .when(
                F.arrays_overlap(
                    features, F.lit(list(model.leaks)).cast("array<string>")
                ),
                "leak",
            )
            .when(features != F.lit(list(model.features)), "changed")
            .otherwise("ok")
        )
        results.append(
            F.struct(
                F.lit(model.name).alias("model_name"),
                F.array_join(features, ",").alias("features"),
                status.alias("status"),
            )
        )
    return features_df.select("run_id", F.inline(F.array(*results)))


def parse_metrics_documents(run_files_df: DataFrame) -> DataFrame:
    """Parse each run's metrics file into a `document` column, which is null if parsing fails."""
    metrics_files_df = run_files_df.filter(F.col("file_name") == METRICS_FILE).select(
        "run_id",
        "file_name",
        json_text.replace_bare_nan(F.col("file_text")).alias("text"),
    )
    return json_text.with_json_object(metrics_files_df, "document", F.col("text")).drop(
        "text"
    )


def unreadable_metrics(documents_df: DataFrame) -> DataFrame:
    """Return the runs whose metrics file is not a valid JSON object."""
    return documents_df.filter(F.col("document").isNull()).select("run_id", "file_name")


def flatten_metrics(documents_df: DataFrame) -> DataFrame:
    """Flatten metrics to one row per run, model, split and numeric metric. NaN becomes null."""
    sections = {
        name: json_text.get_json_field(F.col("document"), name)
        for name in ("classifier", "regressor", "clusterer")
    }
    splits = {name: json_text.members(section) for name, section in sections.items()}
    splits["clusterer"] = F.create_map(F.lit("full"), sections["clusterer"])
    model_structs = [
        F.struct(F.lit(name).alias("model_name"), metrics_by_split.alias("splits"))
        for name, metrics_by_split in splits.items()
    ]
    key_cols = ["run_id", "model_name"]
    value = F.col("value")
    return (
        documents_df.select("run_id", F.inline(F.array(*model_structs)))
        .select(*key_cols, F.explode("splits").alias("split_name", "value"))
        .select(
            *key_cols,
            "split_name",
            F.explode(json_text.members(value)).alias("metric", "value")
        )
        .withColumn("metric_value", json_text.as_number(value))
        .filter(F.col("metric_value").isNotNull() | json_text.is_nan(value))
        .drop("value")
    )


def pivot_metrics(
    long_df: DataFrame, metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Pivot `metrics` to wide format, rounded to four decimals. Unlisted metrics are dropped."""
    key_cols = [
        name for name in long_df.columns if name not in ("metric", "metric_value")
    ]
    return long_df.groupBy(*key_cols).agg(
        *[
            F.round(
                F.max(F.when(F.col("metric") == name, F.col("metric_value"))), 4
            ).alias(name)
            for name in metrics
        ]
    )
