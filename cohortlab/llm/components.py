"""Distributed connected components, computed without collecting any component into one task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.combining import join_lookup
from cohortlab.workspace import Sized, materialise, measure


def reduce_to_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one (node, root) edge per non-root node, preserving connectivity."""
    nodes, endpoint_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoint_idx[: len(src)], endpoint_idx[len(src) :]
    root = np.arange(len(nodes))
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def find_component_roots(edges_df: DataFrame) -> Sized:
    """Given edges (`node`, `other`), map each `node` to its `root`, the component's minimum node.

    Root nodes are omitted. Alternates large-star and small-star steps (Kiveris et al. 2014), so
    even long chains converge in few iterations. Each step is an aggregation followed by a
    skew-aware join that splits high-degree nodes across partitions.
    """
    edges = measure(
        edges_df.filter(F.col("node") != F.col("other"))
        .select(
            F.greatest("node", "other").alias("high"),
            F.least("node", "other").alias("low"),
        )
        .distinct()
    )
    while edges.n_rows:
        parents = measure(
            edges.rows.groupBy(F.col("high").alias("low")).agg(
                F.min("low").alias("parent")
            )
        )
        with_parent_df = materialise(
            join_lookup(edges.rows, parents, ["low"], spread_by="high")
        )
        if (
            parents.n_rows == edges.n_rows
            and not with_parent_df.filter("parent IS NOT NULL").count()
        ):
            break
        edges = _small_star(
            with_parent_df.select("high", F.coalesce("parent", "low").alias("low"))
        )
    return edges.bounding(edges.rows.toDF("node", "root"))


def _small_star(edges_df: DataFrame) -> Sized:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = measure(edges_df.groupBy("high").agg(F.min("low").alias("lowest")))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return measure(
        join_lookup(edges_df, min_neighbours, ["high"], spread_by="low")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def with_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add each node's `root` and `component_id`, the minimum `first_id` in its component."""
    with_root_df = materialise(
        join_lookup(
            nodes_df, find_component_roots(edges_df), ["node"], spread_by="node"
        ).withColumn("root", F.coalesce("root", "node"))
    )
    component_ids = measure(
        with_root_df.groupBy("root")
        .agg(F.min("first_id").alias("component_id"), F.count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
        .drop("n_nodes")
    )
    return join_lookup(
        with_root_df, component_ids, ["root"], spread_by="node"
    ).withColumn("component_id", F.coalesce("component_id", "first_id"))
