"""Checkpoint intermediate results to shared storage and check table sizes before broadcasting.

A table that is read more than once is checkpointed under `spark.checkpoint.dir`, so it survives
executor loss. Its size is measured during the write, without an extra pass.
"""

import operator
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cohortlab.functions.text import quoted

CHECKPOINT_DIR = "spark.checkpoint.dir"
TASK_ROWS = "spark.cohortlab.taskRows"
DEFAULT_TASK_ROWS = 250_000
TASK_BYTES = 32 * 1024 * 1024


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="cohortlab-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for a job with no output folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that a single task or broadcast may hold in memory."""
    return int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@dataclass(frozen=True)
class Sized:
    """A DataFrame with known upper bounds on its row count and size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def load(self) -> float:
        """The table's size as a multiple of the per-task limit."""
        return max(
            self.n_rows / max_task_rows(self.rows.sparkSession),
            self.n_bytes / TASK_BYTES,
        )

    @property
    def small(self) -> bool:
        """Whether the table is small enough to broadcast or to sort in a single task."""
        return self.load <= 1

    def bounding(self, derived_df: DataFrame) -> "Sized":
        """Reuse this table's size bounds for a DataFrame filtered or aggregated from it."""
        return replace(self, rows=derived_df)

    def lookup(self, derived_df: DataFrame) -> "Sized":
        """Like `bounding`, but measure the result if this table is large, as it may be small."""
        return self.bounding(derived_df) if self.small else measure(derived_df)


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like `materialise`, but write Parquet so that later scans benefit from column pruning."""
    path = new_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def measure(df: DataFrame) -> Sized:
    """Materialise `df` and record its row count and estimated size in bytes."""
    observation = Observation()
    checkpointed_df = materialise(
        df.observe(
            observation,
            F.count("*").alias("rows"),
            F.sum(_estimate_row_bytes(df)).alias("bytes"),
        )
    )
    metrics = observation.get
    return Sized(checkpointed_df, metrics["rows"], metrics["bytes"] or 0)


def _estimate_row_bytes(df: DataFrame) -> Column:
    return F.expr(
        " + ".join(
            _byte_size_sql(quoted(field.name), field.dataType) for field in df.schema
        )
    )


def _byte_size_sql(value: str, dtype: DataType) -> str:
    """Build SQL estimating a value's in-memory size: an 8-byte slot plus variable-length data."""
    if isinstance(dtype, StringType | BinaryType):
        content_size = f"octet_length({value})"
    elif isinstance(dtype, StructType):
        content_size = (
            " + ".join(
                _byte_size_sql(f"{value}.{quoted(f.name)}", f.dataType) for f in dtype
            )
            or "0"
        )
    elif isinstance(dtype, MapType):
        keys_size = _byte_size_sql(f"map_keys({value})", ArrayType(dtype.keyType))
        content_size = f"{keys_size} + {_byte_size_sql(f'map_values({value})', ArrayType(dtype.valueType))}"
    elif isinstance(dtype, ArrayType):
        element_size = _byte_size_sql("element", dtype.elementType)
        content_size = (
            f"aggregate({value}, 0L, (total, element) -> total + {element_size})"
        )
    else:
        return "8L"
    return f"8L + coalesce({content_size}, 0)"


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a materialised table across all cores before expensive per-row work.

    The shuffle is skipped if the table already has enough partitions, as large tables do.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], object], at_once: int | None = None
) -> list:
    """Run independent steps in a thread pool so that their short Spark stages overlap."""
    shared_folder(spark)
    with ThreadPoolExecutor(at_once or len(steps)) as pool:
        return list(
            pool.map(
                operator.call,
                [inheritable_thread_target(spark)(step) for step in steps],
            )
        )
