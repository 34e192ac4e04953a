"""Exact top-k search by inner product, with a dual-tree search per pair of blocks."""

import math
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.batches import to_padded_matrix
from cohortlab.llm.columns import is_finite, named
from cohortlab.llm.cover_tree import DualTreeSearch
from cohortlab.workspace import Sized, measure

BLOCK_BYTES = 16 << 20
_MAX_SQUARED_NORM = 2.0**62


def quantise(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null where it is non-finite or too large."""

    def quantise_component(x: Column) -> Column:
        scaled = scale * x.cast("double")
        return F.when(
            is_finite(scaled) & (F.abs(scaled) < _MAX_SQUARED_NORM), F.floor(scaled)
        )

    return F.transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the exact top `k` rows of `data` by inner product for each query.

    Vectors must have integer components (see `quantise`). Returns `query_id`, `rank` (1-based),
    `vec_id` and `score`. Ties go to the smaller id, and a query never matches its own id. If there
    are fewer than `k` candidates, all are returned. The result is empty if either input is empty.

    Both sides are hash-partitioned by id into blocks of about `block_bytes`, so duplicate vectors
    cause no skew. Each pair of blocks is searched with two cover trees and emits `k` hits per query.

    A row is skipped if its id, its vector or any component is null, or if its L2 norm exceeds
    2**31, beyond which scores would overflow. Shorter vectors, including empty ones, are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other
    columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries, valid_data = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries, data)
    )
    parallelism = data.sparkSession.sparkContext.defaultParallelism
    block_counts = {
        "query_block": max(1, math.ceil(valid_queries.n_bytes / block_bytes)),
        "data_block": max(parallelism, math.ceil(valid_data.n_bytes / block_bytes)),
    }

    def group_by_block_pair(vectors: Sized, block_col: str, other_block_col: str):
        return (
            vectors.rows.withColumn(
                block_col, F.pmod(F.hash("id"), F.lit(block_counts[block_col]))
            )
            .withColumn(
                other_block_col,
                F.explode(
                    F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
                ),
            )
            .repartition(2 * max(block_counts.values()), *block_counts)
            .groupBy(*block_counts)
        )

    hits = (
        group_by_block_pair(valid_queries, "query_block", "data_block")
        .cogroup(group_by_block_pair(valid_data, "data_block", "query_block"))
        .applyInArrow(
            partial(_search_blocks, k=k), "query_id long, vec_id long, score long"
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> Sized:
    vector = named(vector_col).cast("array<long>")
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return measure(
        df.select(named(id_col).cast("long").alias("id"), vector.alias("vector"))
        .filter(F.col("id").isNotNull() & (squared_norm <= _MAX_SQUARED_NORM))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _search_blocks(queries: pa.Table, data: pa.Table, *, k: int) -> pa.Table:
    query_idx = data_idx = scores = pa.array([], pa.int64())
    if queries.num_rows and data.num_rows:
        data = data.sort_by("id")
        points = to_padded_matrix(
            pa.concat_tables([queries, data], promote_options="default")["vector"]
        )
        self_idx = pc.index_in(queries["id"], data["id"]).fill_null(-1).to_numpy()
        query_idx, data_idx, scores = DualTreeSearch(
            points[: len(self_idx)], points[len(self_idx) :], self_idx, k
        ).run()
    return pa.table(
        {
            "query_id": queries["id"].take(query_idx),
            "vec_id": data["id"].take(data_idx),
            "score": scores,
        }
    )
