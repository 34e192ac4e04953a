"""Tests for SimHash grouping, Golay keys and connected components, verified against brute force."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from cohortlab.llm import queries
from cohortlab.llm.components import find_component_roots
from cohortlab.llm.golay import GolayKeys, compute_syndromes
from cohortlab.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, collect_rows, read_table_rows, table


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def flip_bits(bits: int, positions) -> int:
    return to_signed_int64(bits ^ sum(1 << pos for pos in positions))


def expected_groups(rows: list[tuple]) -> list[tuple]:
    ids = [i for i, _ in rows]
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            brute_force.connected_components(
                ids, brute_force.find_near_duplicate_pairs(fingerprints, 2)
            ),
        )
    )


def build_corpus() -> list[tuple]:
    base = generate_text(0, 1500)
    rows = [(100 - i, f"{base} {generate_text(i, i % 6)}") for i in range(60)]
    rows += [(200 + i, generate_text(i + 1, i)) for i in range(20)]
    rows += [(300 + i, "Ka LO") for i in range(40)]
    rows += [
        (1, None),
        (2, " \t\n"),
        (3, "ka\x0blo"),
        (4, "ka\u00a0lo"),
        (5, "É a"),
        (6, "é a"),
    ]
    rows += [
        (7, generate_text(7, 120_000)),
        (8, "a b c d"),
        (8, "a b c d"),
        (8, "mi"),
        (9, "x " * 70_000),
    ]
    return rows + [(None, "ka lo"), (None, "only null"), (None, "null as well")]


def test_golay_code_has_4096_codewords_with_min_distance_7():
    messages = np.arange(4096) << 11
    codewords = messages | compute_syndromes(messages)
    assert (
        not compute_syndromes(codewords).any()
        and np.bitwise_count(codewords[1:]).min() == 7
    )


def test_fingerprints_within_two_bits_share_a_key():
    rng, golay_keys = random.Random(0), GolayKeys(2)
    bit_flips = [
        positions for n in range(3) for positions in combinations(range(64), n)
    ]
    for bits in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]:
        row_indices, keys = golay_keys.of(
            np.array([flip_bits(bits, positions) for positions in bit_flips])
        )
        assert np.bincount(row_indices).max() <= 16
        assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
            bit_flips
        )


@pytest.mark.parametrize("distance, part_rows", [(0, 1024), (2, 8), (3, 1024), (4, 50)])
def test_edges_yield_same_components_as_brute_force(spark, distance, part_rows):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(4)]
    perturbed = (
        flip_bits(c, rng.sample(range(64), rng.randint(0, 5))) for c in centres * 80
    )
    fingerprints = sorted(set(perturbed))
    edges_df = find_near_duplicate_edges(
        table(spark, [[x] for x in fingerprints], "node long"), distance, part_rows
    )
    actual = [
        (fingerprints.index(a), fingerprints.index(b)) for a, b in edges_df.collect()
    ]
    expected = brute_force.find_near_duplicate_pairs(fingerprints, distance)
    assert brute_force.connected_components(
        fingerprints, actual
    ) == brute_force.connected_components(fingerprints, expected)


def test_finds_component_roots_for_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *pairwise(chain),
        *[(999, leaf) for leaf in range(200, 400)],
        (5, 5),
        (-1, 3),
        (3, -1),
    ]
    expected = [(node, 100) for node in range(101, 140)] + [(3, -1), (999, 200)]
    expected += [(node, 200) for node in range(201, 400)]
    assert_same_rows(
        collect_rows(
            find_component_roots(table(spark, edges, "node long, other long")).rows
        ),
        expected,
    )


def test_edge_case_document_groups_match_brute_force(spark, either_size):
    result_rows = find_near_duplicates(documents(spark, build_corpus())).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    ]
    assert_same_rows(actual, expected_groups(build_corpus()))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "ka lo"),
        (2, "KA  lo"),
        (None, "ka lo"),
        (5, "mi"),
        (5, "mi"),
        (5, "nu"),
    ]
    docs_df = documents(spark, [*rows, (7, None), (8, ""), (None, "pe"), (None, "ra")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (2, "KA  lo"),
        (5, "mi"),
        (5, "nu"),
        (7, None),
        (None, "pe"),
        (None, "ra"),
    ]
    assert_same_rows(collect_rows(deduplicated_df.select("doc_id", "text")), expected)
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, medium_data):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_data, "documents")
    ]
    expected = [
        (i, f"{fingerprint:016x}", root)
        for i, fingerprint, root in expected_groups(docs)
    ]
    assert_same_rows(
        collect_rows(queries.simhash_duplicates(spark, medium_data)), expected
    )
