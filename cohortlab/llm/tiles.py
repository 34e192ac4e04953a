"""Pairwise comparison within hash buckets, tiled to bound the size of each task.

An oversized bucket is hash-partitioned into parts, and each pair of parts forms a tile that can be
processed independently. Each pair of bucket members is compared in exactly one tile. Candidate
pairs are materialised only inside the task that verifies them.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.combining import join_lookup
from cohortlab.workspace import measure

PART_ROWS = 1024
_PAIR_BATCH_SIZE = 250_000
_TILE_KEY = ("bucket", "low_part", "high_part")


def assign_tiles(postings: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Assign postings (`bucket`, `node`, `resident`) to tiles.

    Tiles with a single member or no `resident` member have no candidate pairs and are dropped.
    """
    oversized_buckets = measure(
        postings.groupBy("bucket")
        .agg(F.ceil(F.count("*") / part_rows).alias("n_parts"))
        .filter("n_parts > 1")
    )
    n_parts = F.coalesce("n_parts", F.lit(1))
    replicated = join_lookup(
        postings, oversized_buckets, ["bucket"], spread_by="node"
    ).select(
        *postings.columns,
        F.pmod(F.xxhash64("node"), n_parts).alias("part"),
        F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("partner"),
    )
    tile_window = Window.partitionBy(*_TILE_KEY)
    return (
        replicated.withColumn("low_part", F.least("part", "partner"))
        .withColumn("high_part", F.greatest("part", "partner"))
        .withColumn(
            "useful",
            (F.count("*").over(tile_window) > 1) & F.max("resident").over(tile_window),
        )
        .filter("useful")
        .select(*_TILE_KEY, "part", "node")
    )


def sort_by_tile(tiles: DataFrame) -> DataFrame:
    """Repartition and sort so each tile's rows are contiguous, as `find_similar_pairs` requires."""
    return tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "part")


def find_similar_pairs(
    batches: Iterable[pa.RecordBatch],
    get_values: Callable[[pa.RecordBatch], np.ndarray],
    is_similar: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield record batches, each with the row indices of similar pairs that share a tile.

    `is_similar` maps the values of two sets of rows to a pairwise Boolean matrix.
    """
    for batch in _rebatch_by_tile(batches):
        values = get_values(batch)
        pair_buffer = []
        n_pairs = 0
        for left, right in _iter_tile_slices(batch):
            i, j = np.nonzero(is_similar(values[left], values[right]))
            pairs = np.array([i + left.start, j + right.start])
            pair_buffer.append(pairs[:, pairs[0] < pairs[1]])
            n_pairs += pair_buffer[-1].shape[1]
            if n_pairs > _PAIR_BATCH_SIZE:
                yield batch, *np.hstack(pair_buffer)
                pair_buffer, n_pairs = [], 0
        if n_pairs:
            yield batch, *np.hstack(pair_buffer)


def _find_tile_starts(batch: pa.RecordBatch) -> list[int]:
    keys = np.array([batch[name].to_numpy() for name in _TILE_KEY])
    return [
        0,
        *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
    ]


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _find_tile_starts(combined)[-1]
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _iter_tile_slices(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    part, low, high = (
        batch[name].to_numpy() for name in ("part", "low_part", "high_part")
    )
    for start, stop in pairwise([*_find_tile_starts(batch), batch.num_rows]):
        if low[start] == high[start]:
            yield slice(start, stop), slice(start, stop)
        else:
            boundary = start + int(np.searchsorted(part[start:stop], high[start]))
            yield slice(start, boundary), slice(boundary, stop)
