"""Tests for Poisson replication: quantiles, target proportions, global ordering and edge cases."""

import math
from collections import Counter
from itertools import accumulate, product

import pytest

from cohortlab.llm import queries
from cohortlab.llm.mixing import mix_sources, poisson_quantile
from tests.llm.corpora import generate_text, add_conflicting_columns
from tests.support import physical_plan, collect_rows, table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_poisson_quantiles_match_exact_cdf(spark):
    cases = product((0.001, 0.3, 0.5, 0.97), (0.01, 1.0, 17.5, 399.0, 5000.0))
    df = table(spark, [*cases, (0.9, 0.0)], "p double, mean double")
    for p, mean, quantile in df.select(
        "*", poisson_quantile(df.p, df["mean"])
    ).collect():
        log_pmf = (
            k * math.log(mean or 1) - mean - math.lgamma(k + 1) for k in range(10_000)
        )
        assert quantile == sum(cdf <= p for cdf in accumulate(map(math.exp, log_pmf)))


def test_mixture_matches_weights_and_order_is_independent_of_partitioning(
    spark, either_size
):
    sources = (
        ["hot"] * 6000
        + ["small"] * 500
        + [None] * 1000
        + ["unlisted"] * 500
        + ["single"]
    )
    docs_df = table(
        spark,
        [(i, "ka lo", source) for i, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )
    weights = {"hot": 2, "small": 4, None: 3, "single": 1, "absent": 5}
    mixed_rows = mix_sources(docs_df, weights, epochs=2).collect()

    counts = Counter(row.source for row in mixed_rows)
    assert set(counts) == {"hot", "small", None, "single"}
    for source, count in counts.items():
        expected = 2 * len(sources) * weights[source] / 10
        assert abs(count - expected) < 4 * math.sqrt(expected)
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    copy_counts = {row.doc_id: row.n_copies for row in mixed_rows}
    actual_copies = sorted((row.doc_id, row["copy"]) for row in mixed_rows)
    assert actual_copies == [
        (i, copy) for i in sorted(copy_counts) for copy in range(copy_counts[i])
    ]
    assert (
        mix_sources(docs_df.repartition(7), weights, epochs=2).collect() == mixed_rows
    )
    assert mix_sources(docs_df, weights, epochs=2, seed=1).collect() != mixed_rows


def test_replicates_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "ka", "a"),
        (3, generate_text(0, 50_000), "a"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, [*rows, (4, "lo", "a"), (4, "lo", "a")], DOCUMENT_SCHEMA)
    )
    mixed_df = mix_sources(docs_df, epochs=20)
    assert set(mixed_df.columns) == {*docs_df.columns, "n_copies", "shuffle_key"}
    counts = (
        mixed_df.groupBy("doc_id", "text", "n_copies", "size", "rate").count().collect()
    )
    assert {(row.doc_id, row.text) for row in counts} == {
        (4, "lo"),
        *[row[:2] for row in rows],
    }
    for row in counts:
        assert row["count"] == row.n_copies * (2 if row.doc_id == 4 else 1)
        assert row.size == "extra" and row.rate == pytest.approx(20)


def test_handles_empty_inputs_and_rejects_negative_weights(spark):
    assert mix_sources(table(spark, [], DOCUMENT_SCHEMA)).count() == 0
    assert mix_sources(table(spark, [(1, "ka", "a")], DOCUMENT_SCHEMA), {}).count() == 0
    with pytest.raises(ValueError, match="negative"):
        mix_sources(table(spark, [], DOCUMENT_SCHEMA), {"a": -1})


def test_query_uses_one_shuffle_and_no_python_udfs(spark, medium_data):
    mixed_df = queries.source_mixture(spark, medium_data)
    plan = physical_plan(mixed_df)
    assert plan.count(") Exchange") == 1 and "Python" not in plan
    assert 850 < len(collect_rows(mixed_df)) < 1150
