"""Shared streaming utilities: a file source, deduplication and idempotent sinks.

A job processes all available input and stops, unless `spark.cohortlab.triggerInterval` is set.
When restarted with the same output folder, it resumes from its checkpoint.

No watermark is used, because duplicates and late rows must be handled correctly however late they
arrive. State grows by one key per record, so it is stored off-heap in RocksDB.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.sources import files
from cohortlab.sources.schemas import Table
from cohortlab.sources.tables import resolve_schema, write_table

BYTES_PER_BATCH = 64 * 1024**3
TRIGGER_INTERVAL = "spark.cohortlab.triggerInterval"

_COMPLETION_MARKER = "_complete.json"
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, table: Table, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream a Parquet folder or single file using the table's declared schema."""
    reader = spark.readStream.schema(resolve_schema(spark, path, table))
    # The file source accepts only folders and globs, so convert a file path to a matching glob.
    source_path = f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(source_path)


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep only the first row for each key across all micro-batches.

    Streaming deduplication has no map-side step, so duplicates are first dropped within each Arrow
    batch. This prevents a hot key from overloading its state partition. Only the key columns are
    sent to Python.
    """

    def is_first_occurrence(*columns: pa.Array) -> pa.Array:
        keys_pdf = pa.table(list(columns), list(key)).to_pandas(
            integer_object_nulls=True
        )
        return pa.array(~keys_pdf.duplicated())

    prefiltered_df = stream_df.where(
        F.arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(*key)
    )
    return prefiltered_df.dropDuplicates(list(key))


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by micro-batch. A replayed batch overwrites its own partition."""

    path: str
    schema: StructType

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        write_table(batch_df, self.path, f"batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all written batches, or return an empty DataFrame if the table does not exist."""
        if not files.exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        reader = spark.read.schema(StructType([*self.schema]).add("batch_id", "long"))
        return reader.parquet(self.path).drop("batch_id")


class UpsertTable:
    """A plain Parquet table with one row per `key`, updated after every micro-batch.

    Each batch's changes are merged into the previous batch's snapshot, so replays are idempotent.
    Each run retains its last two snapshots and its last two replaced table versions.
    """

    def __init__(self, output: str, name: str, key: Sequence[str]):
        self.path, self._key = f"{output}/{name}", key
        self._history = f"{output}/checkpoints/{name}_versions"
        self._snapshots = files.RotatingFolders(self._history, kept=2)
        self._swaps = files.RotatingFolders(self._history, kept=2)
        self._has_published = False

    def write(self, updates_df: DataFrame, batch_id: int) -> None:
        spark = updates_df.sparkSession
        combined_df = updates_df.withColumn("_is_new", F.lit(True))
        if batch_id:
            marker_path = files.expand_glob(
                spark, f"{self._history}/batch-{batch_id - 1}-*/{_COMPLETION_MARKER}"
            )[0]
            previous_df = spark.read.schema(updates_df.schema).parquet(
                marker_path.removesuffix(_COMPLETION_MARKER)
            )
            combined_df = combined_df.union(
                previous_df.withColumn("_is_new", F.lit(False))
            )
        latest = F.max_by(F.struct(*updates_df.columns), "_is_new").alias("latest")
        snapshot_dir = self._snapshots.new(spark, f"batch-{batch_id}")
        combined_df.groupBy(*self._key).agg(latest).select("latest.*").write.parquet(
            snapshot_dir
        )
        files.write_json(spark, f"{snapshot_dir}/{_COMPLETION_MARKER}", batch_id)
        self._publish(spark.read.schema(updates_df.schema).parquet(snapshot_dir))

    def _publish(self, snapshot_df: DataFrame) -> None:
        spark = snapshot_df.sparkSession
        swap_dir = self._swaps.new(spark, "swap")
        snapshot_df.write.parquet(f"{swap_dir}/new")
        if self._has_published:
            files.move(spark, self.path, f"{swap_dir}/replaced")
        else:
            files.archive_existing(spark, self.path)
        files.move(spark, f"{swap_dir}/new", self.path)
        self._has_published = True


def run_micro_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    mode: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run the query, passing each micro-batch to `write_batch`, which must be idempotent."""
    conf = stream_df.sparkSession.conf
    unset_keys = [name for name in _STATE_SETTINGS if conf.get(name, None) is None]
    interval = conf.get(TRIGGER_INTERVAL, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    try:
        for name in unset_keys:
            conf.set(name, _STATE_SETTINGS[name])
        query = writer.option("checkpointLocation", checkpoint_dir).start()
    finally:
        for name in unset_keys:
            conf.unset(name)
    query.awaitTermination()


def append_to(stream_df: DataFrame, output: str, name: str) -> DataFrame:
    """Append the stream to the table `name` and return that table."""
    table = BatchTable(f"{output}/{name}", stream_df.schema)
    run_micro_batches(stream_df, f"{output}/checkpoints/{name}", "append", table.write)
    return table.read(stream_df.sparkSession)


def upsert_into(
    aggregated_df: DataFrame, output: str, name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert each micro-batch's changed rows into the table `name` and return that table."""
    spark = aggregated_df.sparkSession
    table = UpsertTable(output, name, key)
    run_micro_batches(
        aggregated_df, f"{output}/checkpoints/{name}", "update", table.write
    )
    if not files.exists(spark, table.path):
        return write_table(
            spark.createDataFrame([], aggregated_df.schema), output, name
        )
    return spark.read.schema(aggregated_df.schema).parquet(table.path)
