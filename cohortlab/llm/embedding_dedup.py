"""Near-duplicate vector detection: E8 lattice LSH candidates, verified by cosine similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm import tiles
from cohortlab.llm.batches import to_padded_matrix
from cohortlab.llm.columns import is_finite, named
from cohortlab.llm.components import reduce_to_spanning_edges, with_components
from cohortlab.llm.lattice import LatticeHash
from cohortlab.llm.staging import stage
from cohortlab.operators.combining import join_lookup
from cohortlab.workspace import materialise, measure, spread

_DIGEST_COLUMNS = ["digest_a", "digest_b"]


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    hashing: LatticeHash = LatticeHash(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    part_rows: int = tiles.PART_ROWS,
) -> DataFrame:
    """Link vectors that share a lattice cell and have a cosine similarity of at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (the number of directly linked rows),
    `component_id` (the minimum id in its connected component) and `kept` (whether the two ids are
    equal). Pairs below the threshold are never linked; `hashing` controls recall above it.
    Identical vectors are hashed once and always linked.

    Vectors that are null, empty or all zeros, or contain null or non-finite values, are never
    linked. Shorter vectors are zero-padded. Rows with duplicate ids are treated as separate
    vectors. Rows with null ids are linked normally but ignored when choosing the component id.
    Other columns are ignored, and empty input produces empty output.
    """
    if not -1 < threshold < 1:
        raise ValueError("The threshold must lie strictly between -1 and 1")
    vector = named(vector_col)
    is_valid = F.forall(vector, is_finite) & F.exists(vector, lambda x: x != 0)
    df = vectors_df.select(
        named(id_col).alias("vec_id"), F.when(is_valid, vector).alias("vector")
    )
    df = df.withColumns(
        {name: F.xxhash64(F.lit(name), "vector") for name in _DIGEST_COLUMNS}
    )
    deduplicated_df = materialise(
        df.filter("vector IS NOT NULL")
        .groupBy(*_DIGEST_COLUMNS, "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes_df = deduplicated_df.select("node", "copies", "vector")
    edges_df = _find_verified_edges(nodes_df, hashing, threshold, part_rows)
    degrees = measure(edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links")))
    components_df = join_lookup(
        with_components(deduplicated_df.drop("vector"), edges_df),
        degrees,
        ["node"],
        "node",
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    lookup = measure(
        components_df.select(*_DIGEST_COLUMNS, n_links.alias("n_links"), "component_id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(
        df.drop("vector"), lookup, _DIGEST_COLUMNS, spread_by="vec_id"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _find_verified_edges(
    nodes_df: DataFrame, hashing: LatticeHash, threshold: float, part_rows: int
) -> DataFrame:
    """Return partial link counts per node and edges (`node`, `other`) that span each component.

    Only keys are shuffled to assign cells. Vectors are then joined to cells with a candidate pair.
    """
    emit_postings = partial(_emit_postings, hashing=hashing, threshold=threshold)
    postings_df = stage(
        spread(nodes_df, "node").mapInArrow(
            emit_postings, "bucket long, node long, resident boolean"
        ),
        "lattice-cells",
    )
    tiled_df = tiles.sort_by_tile(
        tiles.assign_tiles(postings_df, part_rows).join(nodes_df, "node")
    )
    verify_pairs = partial(
        _verify_candidate_pairs, hashing=hashing, threshold=threshold
    )
    return stage(
        tiled_df.mapInArrow(verify_pairs, "node long, other long, n_links long"),
        "vector-links",
    )


def _emit_postings(
    batches: Iterator[pa.RecordBatch], hashing: LatticeHash, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = to_padded_matrix(batch["vector"])
        for table_idx in range(hashing.tables):
            cells = hashing.cells(vectors, table_idx, threshold)
            row_idx, probe_idx = np.indices(cells.shape).reshape(2, -1)
            yield pa.record_batch(
                {
                    "bucket": cells.ravel(),
                    "node": batch["node"].take(row_idx),
                    "resident": probe_idx == 0,
                }
            )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], hashing: LatticeHash, threshold: float
) -> Iterator[pa.RecordBatch]:
    for rows, i, j in tiles.find_similar_pairs(
        batches, _to_unit_vectors, lambda a, b: a @ b.T >= threshold
    ):
        node_ids = rows["node"].to_numpy()
        copy_counts = rows["copies"].to_numpy()
        i, j = np.where(node_ids[i] < node_ids[j], [i, j], [j, i])
        is_first_cell = _is_first_shared_cell(rows, i, j, hashing, threshold)
        i, j = i[is_first_cell], j[is_first_cell]
        n_links = np.zeros_like(node_ids)
        root_ids = node_ids.copy()
        np.add.at(n_links, np.concatenate([i, j]), copy_counts[np.concatenate([j, i])])
        member_idx, root_idx = reduce_to_spanning_edges(i, j)
        root_ids[member_idx] = node_ids[root_idx]
        edges = pa.record_batch(
            {"node": node_ids, "other": root_ids, "n_links": n_links}
        )
        yield edges.filter(n_links > 0)


def _to_unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    vectors = to_padded_matrix(rows["vector"])
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _is_first_shared_cell(
    rows: pa.RecordBatch,
    i: np.ndarray,
    j: np.ndarray,
    hashing: LatticeHash,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the pairs whose current bucket is the first cell in which they collide.

    A pair collides when one vector's primary cell is a primary or probed cell of the other, which
    can happen in many cells. Counting only the first deduplicates pairs without shuffling them.
    """
    buckets = rows["bucket"].to_numpy()
    is_first_cell = np.zeros(len(i), bool)
    pending = np.arange(len(i))
    for table_idx in range(hashing.tables):
        if not len(pending):
            break
        is_active = np.zeros(rows.num_rows, bool)
        is_active[i[pending]] = is_active[j[pending]] = True
        cells = hashing.cells(
            to_padded_matrix(rows["vector"].filter(is_active)), table_idx, threshold
        )
        filtered_idx = np.cumsum(is_active) - 1
        cells_i = cells[filtered_idx[i[pending]]]
        cells_j = cells[filtered_idx[j[pending]]]
        collides_at_i = (cells_j == cells_i[:, :1]).any(axis=1)
        collides_at_j = (cells_i == cells_j[:, :1]).any(axis=1)
        collides = collides_at_i | collides_at_j
        is_first_cell[pending] = collides & (
            np.where(collides_at_i, cells_i[:, 0], cells_j[:, 0]) == buckets[i[pending]]
        )
        pending = pending[~collides]
    return is_first_cell
