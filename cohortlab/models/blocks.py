"""DataFrames cached as blocks of NumPy columns for iterative training.

Converting rows to arrays costs more than the computation in a pass, so it is done only once. Blocks
are plain tuples or dicts of arrays, because workers cannot import the library's classes.
"""

import math
import operator
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Each task processes one block at a time, which bounds its memory usage.
BLOCK_ROWS = 100_000

_ROWS_PER_PARTITION = 2_000_000
_MIN_PARTITIONS = 2
_MERGE_FAN_IN = 100


def partitions(spark: SparkSession, n_rows: int, min_rows_per_task: int) -> int:
    """Choose a partition count for `n_rows` rows.

    Use one partition per `min_rows_per_task` rows until all cores are busy, then full task waves
    of large partitions.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * _ROWS_PER_PARTITION))
    return max(
        _MIN_PARTITIONS, min(math.ceil(n_rows / min_rows_per_task), n_waves * n_cores)
    )


def pack_blocks(df: DataFrame, pack: Callable[[pa.Table], tuple | dict]) -> RDD:
    """Split each partition into chunks of about `BLOCK_ROWS` rows and apply `pack` to each."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _group_batches(batches):
            yield pa.record_batch(
                {"block": [pickle.dumps(pack(pa.Table.from_batches(chunk)))]}
            )

    return df.mapInArrow(pack_partition, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk = []
    for batch in filter(len, batches):
        chunk.append(batch)
        if sum(map(len, chunk)) >= BLOCK_ROWS:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


@contextmanager
def held(blocks: RDD) -> Iterator[RDD]:
    """Persist blocks on the executors and unpersist them when the context exits."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()


def merge_partials(partials: RDD, merge: Callable = operator.add) -> np.ndarray:
    """Tree-reduce small matrices: per partition first, then via a shuffle if there are many tasks."""
    depth = math.ceil(math.log(partials.getNumPartitions(), _MERGE_FAN_IN))
    return partials.treeReduce(merge, max(depth, 1))
