"""Tests for substring deduplication, verified against a brute-force index of all windows."""

import hashlib
import random

import pyarrow as pa
import pytest

from cohortlab.llm import queries
from cohortlab.llm.anchors import MAX_RUN_WINDOWS, compute_anchor_runs, find_shared_runs
from cohortlab.llm.prefix_doubling import rank_sections
from cohortlab.llm.repeats import remove_duplicate_substrings
from cohortlab.workspace import materialise
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    read_table_rows,
    table,
)


def assert_matches_brute_force(spark, rows, window, **options):
    result_rows = remove_duplicate_substrings(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(list, r.removed)), bytes(r.kept))
        for r in result_rows
    ]
    assert_same_rows(actual, brute_force.remove_duplicate_spans(rows, window))


def build_edge_case_corpus() -> list[tuple]:
    passage = generate_text(0, 60)
    long_text = generate_text(1, 40_000)
    rows = [
        (i, f"{generate_text(i, i % 9)} {passage[i % 5 :]} {generate_text(-i, i % 7)}")
        for i in range(10, 70)
    ]
    rows += [(100 + i, generate_text(2, 30)) for i in range(30)]
    rows += [
        (200, long_text),
        (201, long_text[:90_000] + "#" + long_text[90_001:150_000]),
    ]
    rows += [(210, "a" * 500), (211, "b" + "a" * 49), (212, "a" * 50), (213, "ab" * 90)]
    rows += [(214, "ba" * 40), (220, None), (221, ""), (222, "short"), (223, "short")]
    rows += [
        (230, generate_text(3, 30) * 2),
        (230, generate_text(3, 30) * 2),
        (230, generate_text(3, 20) + passage),
    ]
    rows += [
        (None, passage),
        (None, generate_text(4, 30)),
        (240, generate_text(4, 30)),
        (-5, passage[:70]),
    ]
    rows += [(245, generate_text(5, 20))] * 300 + [
        (246, (generate_text(6, 12) + " ") * 9),
        (247, generate_text(6, 12)),
    ]
    rows += [(250, "é" * 40), (251, "è" + "é" * 30 + "ê"), (105, generate_text(2, 30))]
    return rows


def test_handles_edge_cases_duplicates_and_edits(spark, either_size):
    assert_matches_brute_force(spark, build_edge_case_corpus(), 50)


def test_oversized_sections_match_brute_force(spark):
    assert_matches_brute_force(spark, build_edge_case_corpus(), 50, section_segments=3)


@pytest.mark.parametrize("window", [1, 12, 20, 77])
def test_mutated_texts_over_two_letter_alphabet(spark, window):
    rng = random.Random(window)
    base = rng.choices("ab", k=400)
    texts = ["".join(rng.choice(48 * c + "ab") for c in base) for _ in range(25)]
    assert_matches_brute_force(
        spark, [(i, text[i:]) for i, text in enumerate(texts)], window
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(1, 30)), (2, generate_text(2, 30))]]
)
def test_corpora_without_duplicate_substrings(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor():
    texts = [
        x.encode()
        for x in [
            generate_text(1, 30_000),
            "",
            "a" * 200,
            "ka",
            generate_text(1, 25_000)[7:],
        ]
    ]
    runs = compute_anchor_runs(pa.array(texts), 50)
    anchor_by_window = {}
    covered = []
    for row, start, n_windows, anchor in zip(*[column.tolist() for column in runs]):
        assert 1 <= n_windows <= MAX_RUN_WINDOWS
        for offset in range(start, start + n_windows):
            assert (
                anchor_by_window.setdefault(texts[row][offset : offset + 50], anchor)
                == anchor
            )
            covered.append((row, offset))
    assert covered == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 49)
    ]


def test_shared_runs_exclude_text_unique_to_one_document(spark):
    rows = [(i, generate_text(i, 300) * 2) for i in range(1, 60)] + [
        (60, generate_text(1, 100))
    ]
    docs_df = documents(spark, rows).selectExpr("doc_id", "binary(text) AS text")
    assert {
        row.doc_id for row in find_shared_runs(docs_df, 50, n_bytes=1).collect()
    } == {1, 60}


def test_prefix_doubling_uses_one_shuffle(spark):
    text = generate_text(0, 20).encode()[:52]
    rows = [
        (7, 1, 0, 0, text),
        (7, 2, 0, 10, b"#" + text[1:]),
        (7, 3, 0, 0, text[:30] + b"#" * 22),
    ]
    schema = "section long, doc_id long, text_hash long, start int, bytes binary"
    segments_df = materialise(
        table(spark, rows, schema).selectExpr("*", "false AS is_split")
    )
    duplicates_df = rank_sections(segments_df, 50, n_partitions=4).select(
        "doc_id", "text_hash", "start"
    )
    assert physical_plan(duplicates_df).count(") Exchange") == 1
    assert_same_rows(collect_rows(duplicates_df), [(2, 0, 11), (2, 0, 12)])


def test_query_reports_digests_of_deduplicated_text(spark, medium_data):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_data, "documents")
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force.remove_duplicate_spans(
            docs, 50
        )
    ]
    assert_same_rows(
        collect_rows(queries.repeated_passages(spark, medium_data)), expected
    )
