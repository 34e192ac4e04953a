"""Stage large intermediate results as compressed Parquet tables on shared storage."""

from pyspark.sql import DataFrame

from cohortlab.workspace import new_folder, setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write `rows` under `spark.checkpoint.dir` and return them as stored.

    Nothing can need the shuffles behind a stored table again, so Spark frees them at once. A job
    of several stages then takes the scratch disk of its largest stage, not of all together.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
