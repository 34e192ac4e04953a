"""Cluster cohesion and separation metrics based on (non-squared) Euclidean distance.

The input has a unique `id`, a `point` as an array of doubles and a cluster `label`. Metrics that
need all pairwise distances avoid a row per pair: the points are hashed into blocks, and each task
reduces the distances between two blocks to a few aggregates per point.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.text import is_finite
from cohortlab.operators.combining import join_lookup, join_summaries
from cohortlab.operators.sampling import SEED, weighted_sample
from cohortlab.workspace import Sized, run_concurrently, materialise, measure

# A mean of this many scores between -1 and 1 has a standard error of about 0.01 or less.
SILHOUETTE_SAMPLE = 2000
_LEAST_CLUSTER_SAMPLE = 100

_BLOCK_BYTES = 64 << 20
_LEAST_BLOCK_POINTS = 512
_DISTANCES_AT_ONCE = 1 << 20
_MOST_AXES_WRITTEN_OUT = 16


def filter_valid_points(
    rows: DataFrame, id_column: str, point_column: str, label: str
) -> DataFrame:
    """Keep labelled, all-finite points of the most common dimension (the smallest on ties)."""
    valid_df = rows.select(
        F.col(id_column).alias("id"),
        F.col(point_column).cast("array<double>").alias("point"),
        F.col(label).alias("label"),
    ).where(
        F.col("label").isNotNull()
        & (F.size("point") > 0)
        & F.forall("point", is_finite)
    )
    length_counts_df = valid_df.groupBy(F.size("point").alias("length")).count()
    modal_length_df = (
        length_counts_df.orderBy(F.desc("count"), "length").limit(1).select("length")
    )
    return materialise(valid_df.where(F.size("point") == modal_length_df.scalar()))


def squared_distance(a: Column, b: Column, length: int | None = None) -> Column:
    """Return the squared Euclidean distance between two arrays.

    The sum is unrolled for a small, known `length`, since Spark has no codegen for lambdas.
    """
    if length and length <= _MOST_AXES_WRITTEN_OUT:
        diffs = [a[axis] - b[axis] for axis in range(length)]
        return sum((diff * diff for diff in diffs), F.lit(0.0))
    squared_diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _iter_pairwise_distances(
    left: pd.DataFrame, right: pd.DataFrame
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice for each batch of `left` points and its distances to all `right` points."""
    a = np.stack(left["point"])
    b = np.stack(right["point"])
    a, b = a - a[0], b - a[0]
    a_sq_norms = (a * a).sum(axis=1)
    b_sq_norms = (b * b).sum(axis=1)
    batch_size = max(_DISTANCES_AT_ONCE // len(b), 1)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        sq_norm_sums = a_sq_norms[batch, None] + b_sq_norms
        sq_distances = sq_norm_sums - 2 * a[batch] @ b.T
        # Zero out floating-point error in the distance between identical points.
        sq_distances[sq_distances < 1e-14 * sq_norm_sums] = 0
        yield batch, np.sqrt(sq_distances)


def _apply_to_block_pairs(
    points: Sized, by: Sequence[str], reducer: Callable, schema: str
) -> DataFrame:
    """Apply `reducer` once to every unordered pair of blocks within each group of points.

    `reducer` takes two blocks and returns a pandas DataFrame for each. Every point is shuffled once
    per block, and blocks are as large as task memory allows.
    """
    parallelism = points.rows.sparkSession.sparkContext.defaultParallelism
    min_blocks = min(
        math.ceil(math.sqrt(2 * parallelism)), points.n_rows // _LEAST_BLOCK_POINTS
    )
    n_blocks = max(math.ceil(points.n_bytes / _BLOCK_BYTES), min_blocks, 1)
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    replicated_df = (
        points.rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumn("tile", (high * (high + 1) / 2 + low).cast("int"))
    )

    def reduce_tile(tile: pd.DataFrame) -> pd.DataFrame:
        side = np.sign(tile["block"] - tile["partner"])
        if not side.any():
            return reducer(tile, tile)[0]
        has_both_blocks = side.nunique() == 2
        return (
            pd.concat(reducer(tile[side < 0], tile[side > 0]))
            if has_both_blocks
            else pd.DataFrame()
        )

    tiles_df = replicated_df.repartitionById(n_blocks * (n_blocks + 1) // 2, "tile")
    return tiles_df.groupBy("tile", *by).applyInPandas(reduce_tile, schema)


def _encode_cluster_labels(block: pd.DataFrame) -> tuple[np.ndarray, int]:
    codes, labels = pd.factorize(block["label"])
    return codes, len(labels)


def _add_by_cluster(
    sums: np.ndarray, clusters: np.ndarray, distances: np.ndarray, weights: np.ndarray
) -> None:
    """Add each weighted row of `distances` to its cluster's row of `sums`, in place.

    `clusters` must be sorted.
    """
    starts = np.flatnonzero(np.diff(clusters, prepend=-1))
    sums[clusters[starts]] += np.add.reduceat(distances * weights[:, None], starts)


def silhouette(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact mean silhouette score per clustering; null with fewer than two clusters.

    The cost is quadratic in the number of distinct points; duplicates are merged first. If the
    input is a sample with a `weight` column, the result estimates the population score.
    """
    weight = F.col("weight") if "weight" in points.columns else F.lit(1)
    distinct_points = measure(
        points.groupBy(*by, "label", "point").agg(
            F.min("id").alias("id"),
            F.sum(weight).alias("n"),
            F.max(weight).alias("itself"),
        )
    )
    key_columns = [*by, "id", "label", "n", "itself"]

    def sum_distances_by_cluster(
        *blocks: pd.DataFrame,
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        left, right = (block.sort_values("label") for block in blocks)
        (left_codes, n_left_clusters), (right_codes, n_right_clusters) = map(
            _encode_cluster_labels, (left, right)
        )
        left_sums = np.zeros((n_right_clusters, len(left)))
        right_sums = np.zeros((n_left_clusters, len(right)))
        for batch, distances in _iter_pairwise_distances(left, right):
            _add_by_cluster(
                left_sums[:, batch], right_codes, distances.T, right["n"].to_numpy()
            )
            _add_by_cluster(
                right_sums, left_codes[batch], distances, left["n"].to_numpy()[batch]
            )
        return to_long_format(left, right, left_sums), to_long_format(
            right, left, right_sums
        )

    def to_long_format(
        block: pd.DataFrame, other_block: pd.DataFrame, sums: np.ndarray
    ) -> pd.DataFrame:
        cluster_sizes = other_block.groupby("label")["n"].sum()
        return block.loc[block.index.repeat(len(cluster_sizes)), key_columns].assign(
            other=np.tile(cluster_sizes.index, len(block)),
            members=np.tile(cluster_sizes, len(block)),
            distance=sums.T.ravel(),
        )

    schema_df = distinct_points.rows.selectExpr(
        *key_columns, "label as other", "n as members", "0D as distance"
    )
    is_same_cluster = F.col("label") == F.col("other")
    mean_distance = F.try_divide(
        "distance", F.col("members") - F.col("itself") * is_same_cluster.cast("int")
    )
    intra_distance = F.col("within")
    nearest_distance = F.col("nearest")
    score = F.zeroifnull(
        F.try_divide(
            nearest_distance - intra_distance,
            F.greatest(intra_distance, nearest_distance),
        )
    )
    n_clusters = F.zeroifnull(F.max("n_clusters"))
    return (
        _apply_to_block_pairs(
            distinct_points, by, sum_distances_by_cluster, schema_df.schema
        )
        .groupBy(*key_columns, "other")
        .agg(F.sum("members").alias("members"), F.sum("distance").alias("distance"))
        .groupBy(*key_columns)
        .agg(
            F.max(F.when(is_same_cluster, mean_distance)).alias("within"),
            F.min(F.when(~is_same_cluster, mean_distance)).alias("nearest"),
            F.count("*").alias("n_clusters"),
        )
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.sum("n")).alias("n_points"),
            n_clusters.cast("int").alias("n_clusters"),
            F.when(n_clusters > 1, F.sum(score * F.col("n")) / F.sum("n")).alias(
                "silhouette"
            ),
        )
    )


def davies_bouldin(points: DataFrame) -> DataFrame:
    """Compute the exact Davies-Bouldin index; null with fewer than two clusters.

    Scans `points` twice.
    """
    first_row = points.select(F.size("point")).first()
    axes = range(first_row[0] if first_row else 1)
    centroids = measure(
        points.groupBy("label").agg(
            F.array(*[F.avg(F.col("point")[axis]) for axis in axes]).alias("centre")
        )
    )
    centroid_distance = F.sqrt(
        squared_distance(F.col("point"), F.col("centre"), len(axes))
    )
    scatter_df = (
        join_lookup(points, centroids, ["label"], "id")
        .groupBy("label")
        .agg(F.avg(centroid_distance).alias("scatter"), F.count("*").alias("n"))
    )
    clusters = measure(
        join_lookup(scatter_df, centroids, ["label"], "label").selectExpr(
            "label as id", "centre as point", "scatter", "n"
        )
    )

    def compute_max_ratios(
        left: pd.DataFrame, right: pd.DataFrame
    ) -> list[pd.DataFrame]:
        left_max = np.zeros(len(left))
        right_max = np.zeros(len(right))
        for batch, distances in _iter_pairwise_distances(left, right):
            scatter_sums = (
                left["scatter"].to_numpy()[batch, None] + right["scatter"].to_numpy()
            )
            ratios = scatter_sums / np.where(distances > 0, distances, np.inf)
            left_max[batch], right_max = ratios.max(axis=1), np.maximum(
                right_max, ratios.max(axis=0)
            )
        return [
            left[["id", "n"]].assign(ratio=left_max),
            right[["id", "n"]].assign(ratio=right_max),
        ]

    schema_df = clusters.rows.selectExpr("id", "n", "0D as ratio")
    return (
        _apply_to_block_pairs(clusters, (), compute_max_ratios, schema_df.schema)
        .groupBy("id", "n")
        .agg(F.max("ratio").alias("ratio"))
        .agg(
            F.zeroifnull(F.sum("n")).alias("n_points"),
            F.count("*").cast("int").alias("n_clusters"),
            F.when(F.count("*") > 1, F.avg("ratio")).alias("davies_bouldin"),
        )
    )


def sampled_quality(
    points: DataFrame, seed: int = SEED, sample: int = SILHOUETTE_SAMPLE
) -> DataFrame:
    """Compute Davies-Bouldin on a full materialised table and the silhouette on a seeded sample.

    Small clusters are oversampled, since one may be the nearest cluster for many other points.
    """
    cluster_sizes = measure(points.groupBy("label").agg(F.count("*").alias("size")))
    (n_points,) = cluster_sizes.rows.agg(F.sum("size")).first()
    rate = F.greatest(
        F.lit(sample / (n_points or 1)), _LEAST_CLUSTER_SAMPLE / F.col("size")
    )
    sample_df = weighted_sample(
        join_lookup(points, cluster_sizes, ["label"], "id"),
        "id",
        rate,
        seed,
        "silhouette",
    )
    # Reweight by the actual sample count so each cluster's weights sum to exactly its true size.
    sample_df = sample_df.withColumn(
        "weight", F.col("size") / F.count("*").over(Window.partitionBy("label"))
    )
    davies_bouldin_df, silhouette_df = run_concurrently(
        points.sparkSession,
        lambda: davies_bouldin(points),
        lambda: silhouette(sample_df),
    )
    return join_summaries(davies_bouldin_df, silhouette_df.select("silhouette"))
