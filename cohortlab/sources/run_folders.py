"""Read training run output folders into a single DataFrame of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources import files
from cohortlab.sources.schemas import MANIFEST_FILE, METRICS_FILE
from cohortlab.sources.tables import require_path


def read_run_folders(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Return one row per entry of each folder under `runs_dir`, with the folder name as `run_id`.

    A nested folder, such as a table, counts as one file. File contents are read only for manifests
    and metrics.
    """
    require_path(spark, runs_dir)
    prefix = files.qualify_path(spark, runs_dir) + "/"

    def scan_files(glob_pattern: str) -> DataFrame:
        files_df = spark.read.load(
            runs_dir,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter=glob_pattern,
        )
        parts = F.split(F.substr("path", F.lit(len(prefix) + 1)), "/")
        return files_df.withColumns(
            {"run_id": F.get(parts, 0), "file_name": F.get(parts, 1)}
        )

    join_keys = ["run_id", "file_name"]
    metadata_df = (
        scan_files("*")
        .dropna(subset="file_name")
        .groupBy(*join_keys)
        .agg(
            F.max("modificationTime").alias("written_at"),
            F.sum("length").alias("size_bytes"),
        )
    )
    contents_df = (
        scan_files("*.json")
        .filter(F.col("file_name").isin(MANIFEST_FILE, METRICS_FILE))
        .select(*join_keys, F.col("content").cast("string").alias("file_text"))
    )
    return metadata_df.join(contents_df, join_keys, "left")
