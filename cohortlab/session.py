"""SparkSession setup with defaults tuned for the library's jobs."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A report generates several hundred classes, and Spark caches only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression costs more than most small stages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    conf = (
        SparkConf()
        .setAppName("cohortlab")
        .setAll(list((DEFAULTS | (settings or {})).items()))
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    is_local = spark.sparkContext.master.startswith("local")
    if is_local and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
