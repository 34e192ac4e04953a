"""Queries over the artifacts of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import runs
from cohortlab.sources import schemas
from cohortlab.sources.tables import read_table, write_table
from cohortlab.workspace import materialise, new_folder


def artifact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run has the artifacts required for serving, and list any missing files."""
    return runs.check_artifacts(read_table(spark, data_dir, schemas.RUN_FILES))


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored feature list for target leakage and deviations from the standard list."""
    return runs.check_manifests(read_table(spark, data_dir, schemas.RUN_FILES))


def stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs' metrics in long format and write a report of unparseable files."""
    parsed_df = materialise(
        runs.parse_metrics_documents(read_table(spark, data_dir, schemas.RUN_FILES))
    )
    write_table(
        runs.unreadable_metrics(parsed_df),
        new_folder(spark, "runs"),
        "unreadable_metrics",
    )
    return runs.flatten_metrics(parsed_df)


def run_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stored metrics to wide format, with one row per run, model and split."""
    parsed_df = runs.parse_metrics_documents(
        read_table(spark, data_dir, schemas.RUN_FILES)
    )
    return runs.pivot_metrics(runs.flatten_metrics(parsed_df))
