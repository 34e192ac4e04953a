"""Tests for dual-tree search: cover tree invariants, pruning, and agreement with brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm.__main__ import main
from cohortlab.llm.cover_tree import CoverTree, DualTreeSearch
from cohortlab.llm.search import quantise, top_inner_products
from tests.llm import brute_force
from tests.llm.corpora import create_embeddings_df
from tests.support import assert_same_rows, collect_rows, read_table_rows


def generate_clustered_vectors(seed: int, n_vectors: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 100, (30, 8))
    return np.floor(
        centres[rng.integers(30, size=n_vectors)] + rng.normal(0, noise, (n_vectors, 8))
    )


def test_tree_satisfies_covering_and_nesting_invariants():
    points = generate_clustered_vectors(0, 3000, 5)
    tree = CoverTree.build(points)
    assert sorted(tree.centre[tree.size == 1]) == list(range(len(points)))
    for node in np.flatnonzero(tree.size > 1):
        distances = np.linalg.norm(
            points[tree.members(node)] - points[tree.centre[node]], axis=1
        )
        children = tree.children(np.array([node]))
        assert distances.max() == pytest.approx(tree.radius[node])
        assert tree.centre[children[0]] == tree.centre[node]
        assert tree.size[children].sum() == tree.size[node]
        assert tree.radius[children].max() <= tree.radius[node] / 1.3 + 1e-9


@pytest.mark.parametrize("noise, most_scored", [(0, 0.5), (3, 0.3), (300, 1.0)])
def test_pruning_skips_pairs_without_changing_top_k(noise, most_scored):
    vectors = generate_clustered_vectors(1, 5000, noise)
    query_indices = np.arange(0, 5000, 2)
    search = DualTreeSearch(vectors[query_indices], vectors, query_indices, 5)
    _, actual_indices, scores = search.run()
    products = vectors[query_indices] @ vectors.T
    products[np.arange(len(query_indices)), query_indices] = -np.inf
    expected_indices = np.argsort(-products, axis=1, kind="stable")[:, :5]
    assert (actual_indices == expected_indices.ravel()).all()
    assert (
        scores == np.take_along_axis(products, expected_indices, axis=1).ravel()
    ).all()
    assert search.n_scored <= most_scored * products.size


def test_multi_block_search_with_ties_and_duplicates_matches_brute_force(spark):
    points = (
        np.random.default_rng(2).integers(-3, 4, (400, 3)).tolist() + [[3, 3, 3]] * 200
    )
    vectors = dict(zip(range(600, 0, -1), points))
    query_vectors = {i: x for i, x in vectors.items() if i % 3 == 0} | {9999: [0, 0, 0]}
    input_dfs = [
        create_embeddings_df(spark, list(by_id.items()), "long")
        for by_id in (query_vectors, vectors)
    ]
    result_df = top_inner_products(*input_dfs, k=4, block_bytes=3000)
    assert_same_rows(
        collect_rows(result_df),
        brute_force.top_k_dot_products(query_vectors, vectors, 4),
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    large_value = 2**30 + 1
    valid_vectors = {
        1: [1, 2],
        2: [5],
        3: [],
        4: [large_value, 1],
        5: [large_value, -3],
    }
    edge_cases = [
        (6, None),
        (7, [1, None]),
        (None, [9, 9]),
        (8, [2**40]),
        (1, [1, 2]),
        (2, [7]),
    ]
    df = create_embeddings_df(spark, [*valid_vectors.items(), *edge_cases], "long")
    empty_df = create_embeddings_df(spark, [], "long")
    assert_same_rows(
        collect_rows(top_inner_products(df, df, k=9)),
        brute_force.top_k_dot_products(valid_vectors, valid_vectors, 9),
    )
    assert top_inner_products(df, empty_df).count() == 0
    assert top_inner_products(empty_df, df).count() == 0


def test_quantise_floors_and_returns_null_for_unrepresentable_values(spark):
    df = create_embeddings_df(
        spark, [(1, [0.5, -0.001, math.nan, math.inf, None, 1e38])], "float"
    )
    assert df.select(quantise(F.col("embedding"), 256)).first()[0] == [
        128,
        -1,
        *[None] * 4,
    ]


def test_cli_query_matches_brute_force(spark, medium_data, tmp_path):
    main(["nearest_vectors", f"--data={medium_data}", f"--output={tmp_path}"])
    rows = read_table_rows(medium_data, "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    expected = brute_force.top_k_dot_products(
        {i: x for i, x in vectors.items() if i % 50 == 0}, vectors, 5
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "nearest_vectors"))), expected
    )
