"""Tests for tokenization and sequence packing: dominance reduction, best fit and round trips."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from cohortlab.llm import queries
from cohortlab.llm.bin_plan import (
    best_fit_decreasing,
    plan_sequences,
    reduce_by_dominance,
)
from cohortlab.llm.packing import pack_pieces, assemble_sequences
from cohortlab.llm.tokens import tokenize_and_split
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, collect_rows, read_table_rows, table


def expected_pieces(
    rows: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    encoded = [
        (i, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for i, text in rows
    ]
    return [
        piece
        for i, ids in encoded
        for piece in brute_force.pieces(i, [*ids, 0], capacity)
    ]


def assert_valid_packing(packed_pdf: pd.DataFrame, capacity: int) -> None:
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    ends = sorted_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        sorted_pdf["offset"] == ends - sorted_pdf["length"]
    ).all() and ends.max() <= capacity


def count_by_length(lengths: list[int], capacity: int) -> np.ndarray:
    return np.bincount(lengths, minlength=capacity + 1)


def test_dominance_reduction_preserves_optimal_sequence_count():
    rng, pattern_sizes = random.Random(0), Counter()
    for _ in range(400):
        lengths = rng.choices(range(rng.randint(1, 9), rng.randint(12, 30)), k=8)
        fixed_patterns, remaining_counts = reduce_by_dominance(
            count_by_length(lengths, 30)
        )
        remaining_lengths = np.repeat(np.arange(31), remaining_counts).tolist()
        n_sequences = sum(
            x.n_sequences for x in fixed_patterns
        ) + brute_force.min_sequence_count(remaining_lengths, 30)
        assert n_sequences == brute_force.min_sequence_count(lengths, 30)
        pattern_sizes.update(
            sum(count for _, count in pattern.runs) for pattern in fixed_patterns
        )
    assert set(pattern_sizes) == {1, 2, 3}


def test_dominance_reduction_can_use_fewer_sequences_than_best_fit():
    lengths = [3, 3, 2, 2, 2, 2]
    assert len(brute_force.best_fit_remaining_capacities(lengths, 7)) == 3
    assert (
        sum(pattern.n_sequences for pattern in plan_sequences(Counter(lengths), 7)) == 2
    )


def test_pattern_based_best_fit_matches_per_piece_best_fit():
    rng = random.Random(1)
    for _ in range(100):
        lengths = rng.choices(range(1, rng.randint(2, 41)), k=rng.randint(1, 150))
        patterns = best_fit_decreasing(count_by_length(lengths, 40))
        remaining_capacities = [x.room for x in patterns for _ in range(x.n_sequences)]
        assert remaining_capacities == brute_force.best_fit_remaining_capacities(
            lengths, 40
        )


def test_plan_size_is_bounded_for_100_billion_pieces():
    rng = random.Random(2)
    histogram = {length: rng.randint(1, 10**8) for length in range(1, 2049)}
    patterns = plan_sequences(histogram, 2048)
    assigned_counts = Counter()
    for pattern in patterns:
        for length, count in pattern.runs:
            assigned_counts[length] += count * pattern.n_sequences
    assert assigned_counts == histogram and len(patterns) <= 4 * 2048


@pytest.mark.parametrize(
    "file, by_word", [(queries.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_packing_round_trips_tokens_of_edge_case_documents(
    spark, either_size, file, by_word
):
    rows = [(i, generate_text(i, i % 40)) for i in range(80)] + [
        (3, generate_text(3, 3)),
        (None, "ka"),
        (90, None),
    ]
    rows += [(92, "ΟΔΟΣ e\u0301 \u0301x\u00a0y\x0b\x1c it's 2024<|endoftext|>!")]
    rows += [(91, generate_text(0, 5000)), (93, "z" * 3000), (94, " \n\t")]
    pieces_df = tokenize_and_split(documents(spark, rows), file, 64, by_word=by_word)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "piece AS offset", "piece AS end", "piece AS row"), 64
    )
    expected = expected_pieces(rows, file, 64)
    assert_same_rows(collect_rows(packed_df.select(*pieces_df.columns)), expected)
    assert_valid_packing(packed_df.toPandas(), 64)

    unpacked = []
    for row in assemble_sequences(packed_df).collect():
        ends = 4 * np.cumsum(row.lengths)
        unpacked += [
            (i, row.ids[e - 4 * n : e])
            for i, n, e in zip(row.doc_ids, row.lengths, ends)
        ]
    assert_same_rows(unpacked, [(piece[0], piece[-1]) for piece in expected])


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_split(documents(spark, []), queries.TOKENIZER))
        ).count()
        == 0
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    rows = [(1, 0, 9), (2, 0, None), (3, 0, 2)]
    pieces_df = table(spark, rows, "doc_id long, piece int, length long")
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 8)


def test_query_packs_within_one_percent_of_lower_bound(spark, medium_data):
    packed_pdf = queries.packed_documents(spark, medium_data).toPandas()
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_data, "documents")
    ]
    expected = [
        (*x[:4], zlib.crc32(x[4]))
        for x in expected_pieces(docs, queries.TOKENIZER, 2048)
    ]
    assert_same_rows(packed_pdf.iloc[:, :5].values.tolist(), expected)
    assert_valid_packing(packed_pdf, 2048)
    assert (
        packed_pdf["sequence_id"].nunique() <= 1.01 * packed_pdf["length"].sum() / 2048
    )
