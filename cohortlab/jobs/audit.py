"""Audit past training runs: check which are ready for serving and compare their metrics."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import runs as checks
from cohortlab.sources.run_folders import read_run_folders
from cohortlab.sources.tables import write_tables
from cohortlab.workspace import materialise


def run(spark: SparkSession, runs: str, output: str) -> DataFrame:
    """Validate the runs under `runs`, write the audit tables and return each run's status."""
    run_files_df = materialise(read_run_folders(spark, runs))
    metrics_df = checks.parse_metrics_documents(run_files_df)
    tables = write_tables(
        spark,
        output,
        artifacts=lambda: checks.check_artifacts(run_files_df),
        manifests=lambda: checks.check_manifests(run_files_df),
        unreadable_metrics=lambda: checks.unreadable_metrics(metrics_df),
        metrics=lambda: checks.flatten_metrics(metrics_df),
        summary=lambda: checks.pivot_metrics(checks.flatten_metrics(metrics_df)),
    )
    return tables["artifacts"]
