"""Tests for E8 lattice hashing: decoding, recall against brute force, and edge-case vectors."""

from itertools import combinations, product

import numpy as np
import pytest

from cohortlab.llm import queries
from cohortlab.llm.embedding_dedup import find_near_duplicate_vectors
from cohortlab.llm.lattice import nearest_point, nearest_neighbour_steps
from tests.llm import brute_force
from tests.llm.corpora import create_embeddings_df
from tests.support import assert_same_rows, collect_rows, read_table_rows


def generate_e8_root_vectors() -> np.ndarray:
    axes = np.eye(8)
    signs = list(product([-1, 1], repeat=2))
    integer_roots = [
        s * axes[i] + t * axes[j]
        for i, j in combinations(range(8), 2)
        for s, t in signs
    ]
    return np.array(
        integer_roots + [x for x in product([-0.5, 0.5], repeat=8) if sum(x) % 2 == 0]
    )


def rotate_to_cosine(
    directions: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to `directions`."""
    directions = directions / np.linalg.norm(directions, axis=1, keepdims=True)
    orthogonal = rng.normal(size=directions.shape)
    orthogonal -= (orthogonal * directions).sum(axis=1, keepdims=True) * directions
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * directions + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids: list, points: np.ndarray) -> list[tuple]:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    roots = brute_force.connected_components(ids, np.argwhere(adjacency).tolist())
    return [
        (i, int(n), root, i == root)
        for i, n, root in zip(ids, adjacency.sum(axis=1), roots)
    ]


def test_decoder_and_probes_select_nearest_lattice_points():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    steps = generate_e8_root_vectors()
    decoded = nearest_point(points)
    assert (decoded.sum(axis=1) % 2 == 0).all() and (
        (decoded - decoded[:, :1]) % 1 == 0
    ).all()
    projections = (points - decoded) @ steps.T
    assert len(steps) == 240 and projections.max() <= 1
    expected = np.stack(
        [
            steps[projections[:, :112].argmax(1)],
            steps[112 + projections[:, 112:].argmax(1)],
        ],
        axis=1,
    )
    assert (nearest_neighbour_steps(points - decoded) == expected).all()


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(800, 64))
    points = np.vstack(
        [
            base,
            rotate_to_cosine(base[:600], 0.9501, rng),
            rotate_to_cosine(base[600:], 0.9499, rng),
        ]
    )
    result_pdf = find_near_duplicate_vectors(
        create_embeddings_df(spark, list(enumerate(points.tolist())))
    ).toPandas()
    link_counts = result_pdf.set_index("vec_id").sort_index()["n_links"]
    assert (
        link_counts[:600].mean() > 0.97
        and link_counts.max() == 1
        and link_counts[600:800].sum() == 0
    )


@pytest.mark.parametrize("part_rows", [16, 1024])
def test_counts_pairs_once_in_dense_clusters_duplicates_and_chains(
    spark, either_size, part_rows
):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(50, 32))
    chain = [base[2:3]]
    for _ in range(6):
        chain.append(rotate_to_cosine(chain[-1], 0.97, rng))
    cluster = rotate_to_cosine(np.repeat(base[:1], 90, axis=0), 0.995, rng)
    points = np.vstack([base, cluster, *[cluster[:1]] * 70, 3 * base[1:2], *chain])
    ids = rng.permutation(len(points)).tolist()
    embeddings_df = create_embeddings_df(spark, list(zip(ids, points.tolist())))
    result_df = find_near_duplicate_vectors(embeddings_df, part_rows=part_rows)
    assert_same_rows(collect_rows(result_df), brute_force_dedup(ids, points))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors), (10, [1.0]), (None, [2.0])] + [
        (11, [1e300, 0.0])
    ] * 2
    expected = [(i, 0, i, True) for i in range(len(invalid_vectors))]
    expected += [
        (10, 3, 10, True),
        (11, 3, 10, False),
        (11, 3, 10, False),
        (None, 3, 10, False),
    ]
    assert_same_rows(
        collect_rows(find_near_duplicate_vectors(create_embeddings_df(spark, rows))),
        expected,
    )
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, medium_data):
    rows = read_table_rows(medium_data, "embeddings")
    expected = brute_force_dedup(
        [x["vec_id"] for x in rows], np.array([x["embedding"] for x in rows])
    )
    assert_same_rows(
        collect_rows(queries.embedding_duplicates(spark, medium_data)), expected
    )
