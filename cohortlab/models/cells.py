"""Binned training data for trees. Rows with identical feature bins are aggregated into a cell."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.models.blocks import pack_blocks, partitions
from cohortlab.models.trees import LEAF, to_column_matrix
from cohortlab.workspace import measure

BINS = 64
# Approximate sample size for computing bin edges, as in MLlib. All rows are then binned and used.
EDGE_SAMPLE_ROWS = 10_000

_ROWS_PER_SAMPLE_PARTITION = 250_000
_MIN_CELLS_PER_TASK = 1_000_000


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], n_rows: int, total_weight: float, seed: int
) -> list[np.ndarray]:
    """Compute the values at which each feature's bins start. `df` must have `_id` and `_weight`.

    The edges match MLlib's for the same seed. Its sampler is JVM-only and depends on partitioning
    and row order, so rows are repartitioned and sorted by id to make the sample deterministic.
    """
    spark = df.sparkSession
    fraction = min(EDGE_SAMPLE_ROWS / n_rows, 1.0)
    partitioned_df = df.repartition(
        max(2, math.ceil(n_rows / _ROWS_PER_SAMPLE_PARTITION)), "_id"
    )
    jdf = partitioned_df.sortWithinPartitions("_id").select("_weight", *features)._jdf
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_jrdd = jdf.javaRDD().sample(False, fraction, sample_seed)
    sample_df = DataFrame(
        jdf.sparkSession().createDataFrame(sample_jrdd, jdf.schema()), spark
    )
    weights, *columns = to_column_matrix(sample_df.toArrow().columns)
    return [
        _compute_feature_edges(column, weights, fraction * total_weight)
        for column in columns
    ]


def _compute_feature_edges(
    column: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return bin edges just above the midpoints of adjacent distinct values.

    With more than `BINS` values, only the edges at weighted quantiles are kept. Zero is assigned
    whatever part of the sample's `expected_weight` the nonzero values do not account for.
    """
    column, weights = column[column != 0], weights[column != 0]
    if (zero_weight := expected_weight - weights.sum()) > 1e-12 * expected_weight:
        column = np.append(column, 0)
        weights = np.append(weights, zero_weight)
    values, value_indices = np.unique(column, return_inverse=True)
    edges = np.nextafter(values[:-1] / 2 + values[1:] / 2, np.inf)
    if len(values) > BINS:
        selected_indices = []
        value_weights = np.bincount(value_indices, weights)
        for edge_index, weighted_rank in enumerate(
            (value_weights.cumsum() - value_weights / 2)[1:]
        ):
            if weighted_rank > (len(selected_indices) + 1) * expected_weight / BINS:
                selected_indices.append(edge_index)
        edges = edges[selected_indices]
    return np.unique(edges[np.isfinite(edges)])


@dataclass(frozen=True)
class Cells:
    """A block of cells. Trees must use bin indices as thresholds and store nodes in level order."""

    n_bins: int
    bins: np.ndarray
    n_rows: np.ndarray
    target_sum: np.ndarray
    draw: np.ndarray | None
    margin: np.ndarray

    def nodes(self, tree: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each cell reaches."""
        node_ids = np.zeros(len(self.n_rows), np.min_scalar_type(len(tree)))
        for node, (feature, threshold, left, *_) in enumerate(tree.tolist()):
            if feature != LEAF:
                goes_right = self.bins[feature] >= int(threshold)
                node_ids += (node_ids == node) * (
                    goes_right + node_ids.dtype.type(left - node)
                )
        return node_ids

    def within(self, tree: np.ndarray, leaves: Sequence[int]) -> "Cells":
        """Filter to the cells that reach one of `leaves`."""
        if len(tree) == 1:
            return self
        indices = np.flatnonzero(
            np.isin(np.arange(len(tree)), leaves).take(self.nodes(tree))
        )
        columns = {
            name: x.take(indices, axis=-1)
            for name, x in vars(self).items()
            if np.ndim(x)
        }
        return replace(self, **columns)

    def margins(self, trees: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the cumulative margins after applying each tree."""
        margin = self.margin
        for tree in trees:
            yield (margin := margin + tree["leaf_value"].take(self.nodes(tree)))

    def after(self, trees: Sequence[np.ndarray]) -> "Cells":
        """Return the cells with the predictions of `trees` added to their margins."""
        cells = self
        for margin in self.margins(trees):
            cells = replace(self, margin=margin)
        return cells

    def histograms(
        self, tree: np.ndarray, leaves: Sequence[int], stats: list[np.ndarray]
    ) -> np.ndarray:
        """Sum `stats` into histograms indexed by leaf, statistic, feature and bin.

        The cells must already be filtered to `leaves` using `within`. When cells far outnumber bin
        pairs, a single `bincount` covers two features.
        """
        group_size = 2 if len(self.n_rows) > 3 * len(leaves) * self.n_bins**2 else 1
        leaf_lookup = np.zeros(
            len(tree), np.min_scalar_type(len(leaves) * self.n_bins**group_size)
        )
        leaf_lookup[leaves] = range(len(leaves))
        leaf_indices = leaf_lookup.take(self.nodes(tree))
        histograms = []
        for start in range(0, len(self.bins), group_size):
            flat_indices, shape = leaf_indices, [len(leaves)]
            for bins in self.bins[start : start + group_size]:
                flat_indices, shape = flat_indices * self.n_bins + bins, [
                    *shape,
                    self.n_bins,
                ]
            flat_indices, size = flat_indices.astype(np.intp), math.prod(shape)
            joint = np.array(
                [np.bincount(flat_indices, x, size).reshape(shape) for x in stats]
            )
            histograms += (
                [joint] if len(shape) == 2 else [joint.sum(axis=-1), joint.sum(axis=-2)]
            )
        return np.array(histograms).swapaxes(0, 2)


def build_cell_blocks(
    df: DataFrame,
    features: Sequence[str],
    edges: list[np.ndarray],
    extra_group_cols: Sequence[str] = (),
) -> RDD:
    """Bin and aggregate rows with a `_target` column into blocks, each a dict of `Cells` fields.

    Rows that differ in any of `extra_group_cols` are not merged.
    """
    bin_cols = [f"_bin_{i}" for i in range(len(features))]
    # Bucketizer requires at least two bins, so a constant feature gets an empty second bin.
    splits = [[-np.inf, *(x.tolist() or [np.finfo(float).max]), np.inf] for x in edges]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(features), outputCols=bin_cols
    )
    cells = measure(
        bucketizer.transform(df)
        .groupBy(
            *[F.col(name).cast("tinyint").alias(name) for name in bin_cols],
            *extra_group_cols,
        )
        .agg(F.count("*").alias("n_rows"), F.sum("_target").alias("target_sum"))
    )

    def pack_cells(table: pa.Table) -> dict:
        return {
            "n_bins": max(map(len, splits)) - 1,
            "bins": to_column_matrix(table.select(bin_cols).columns).astype(np.uint8),
            "n_rows": _downcast_counts(table["n_rows"].to_numpy()),
            "target_sum": _downcast_counts(table["target_sum"].to_numpy()),
            "draw": (
                table["_draw"].to_numpy().view(np.uint64)
                if "_draw" in extra_group_cols
                else None
            ),
            "margin": np.zeros(len(table)),
        }

    n_partitions = partitions(df.sparkSession, cells.n_rows, _MIN_CELLS_PER_TASK)
    return pack_blocks(
        cells.rows.repartition(n_partitions, *bin_cols, *extra_group_cols), pack_cells
    )


def _downcast_counts(values: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest lossless dtype, since every pass re-reads them."""
    are_counts = np.array_equal(values, np.rint(values).clip(0, 2**32 - 1))
    return (
        values.astype(np.min_scalar_type(int(values.max()))) if are_counts else values
    )
