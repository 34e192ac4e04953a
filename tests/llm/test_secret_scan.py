"""Tests for secret scanning, verified against Python's `re`. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import queries, trigrams
from cohortlab.llm.secret_scan import (
    GENERIC_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from cohortlab.workspace import setting
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, physical_plan, collect_rows, read_table_rows

# Fake secrets and near misses, randomly concatenated to build test documents.
FRAGMENTS = [
    *[
        "PassWord",
        "passwd",
        "SECRET",
        "token",
        "api_key",
        "ApiKey",
        "to\u212aen",
        "paſswd",
    ],
    *[
        "=",
        " = ",
        ": ",
        '": "',
        "'",
        " ",
        "\n",
        "abc",
        "madeup1",
        "é",
        "😀",
        "\ufeff",
        "İ",
    ],
    *["AKIA", "MADEUP00", "AKIA" + "X" * 16, "0123456789ab", "f" * 23],
    *["ghp_" + "x" * 36, "AIza" + "x" * 35, "xoxb-" + "0" * 10, "sk_live_" + "x" * 16],
    *["https://made:up@example.org", " eyJmadeup00.eyJmadeup00.xx"],
    "-----BEGIN MADE UP PRIVATE KEY-----\nbWFkZSB1cA==\n-",
]


def build_corpus() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25)))) for i in range(400)
    ]
    rows += [
        (500, None),
        (501, ""),
        (None, "token=madeup1"),
        (None, "ka"),
        rows[0],
        (1, "token"),
    ]
    rows += [
        (502, "token: token : madeup1"),
        (503, generate_text(0, 100_000) + " secret=madeup1"),
    ]
    return rows + [(504, "é token=madeup1 " * 5000), (505, "a" * 200_000)]


def matches_query(query: trigrams.Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


def test_spans_match_brute_force(spark, either_size):
    rows = build_corpus()
    docs_df = documents(spark, rows)
    result_df = find_secrets(docs_df)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    actual = [
        (row.doc_id, [tuple(span) for span in row.secrets])
        for row in result_df.collect()
    ]
    assert_same_rows(
        actual, [(i, brute_force.secrets(text, RULES)) for i, text in rows]
    )
    assert {span[3] for _, spans in actual for span in spans} == {
        rule.kind for rule in RULES
    }


@pytest.mark.parametrize("shared", ["id", "text"])
def test_duplicate_ids_or_texts_do_not_skew_partitions(spark, at_scale, shared):
    same_id_rows = [(None, f"token=madeup{i}") for i in range(800)]
    rows = same_id_rows if shared == "id" else [(i, "token=madeup") for i in range(800)]
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        by_partition = find_secrets(documents(spark, rows)).groupBy(
            F.spark_partition_id()
        )
        secrets_per_partition = dict(
            by_partition.agg(F.sum(F.size("secrets"))).collect()
        )
    assert (
        sum(secrets_per_partition.values()) == 800
        and max(secrets_per_partition.values()) < 200
    )


def test_redaction_masks_exactly_the_matched_spans(spark):
    rows = build_corpus()
    docs_df = documents(spark, rows)
    redacted_df = redact_secrets(docs_df, mask="<>")
    assert redacted_df.columns == docs_df.columns
    expected = [
        (i, brute_force.redact_text(text, RULES, "<>"), "extra") for i, text in rows
    ]
    assert_same_rows(
        collect_rows(redacted_df.select("doc_id", "text", "secrets")), expected
    )


@pytest.mark.parametrize("rules", [RULES, (), (SecretRule("digits", "[0-9]+"),)])
def test_empty_input_returns_no_rows(spark, rules):
    assert find_secrets(documents(spark, []), rules).collect() == []


@pytest.mark.parametrize(
    "pattern",
    [
        "abc",
        "(?i)AB[cd]a",
        "a(bc|d)?ab",
        "(abc|d+)a",
        "(abc)+d",
        "(abc)*d",
        "ab.cda",
        "[^a]bcd$",
    ]
    + [
        r"(ab)\1c",
        "[a-d][a-d][a-d][a-d]a",
        "abc(?!d)",
        "a{2,}bca",
        "(ab|)cd",
        "abé?cd",
    ],
)
def test_trigram_query_has_no_false_negatives(pattern):
    rng = random.Random(1)
    query = trigrams.build_trigram_query(pattern)
    texts = ["".join(rng.choices("abcd", k=rng.randint(1, 9))) for _ in range(5000)]
    matching_texts = [text for text in texts if re.search(pattern, text)]
    assert matching_texts and all(matches_query(query, text) for text in matching_texts)


def test_trigram_query_rejects_plain_text_unless_rule_has_no_required_trigram():
    candidate_kinds = [
        x.kind
        for x in RULES
        if matches_query(trigrams.build_trigram_query(x.pattern), "tokyo ken")
    ]
    assert candidate_kinds == ["hex"]
    assert trigrams.build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}


def test_full_index_contains_every_trigram(spark):
    postings_df = trigrams.build_postings(
        documents(spark, [(1, "AbabA"), (2, "ab"), (3, "bab")])
    )
    assert_same_rows(collect_rows(postings_df), [("aba", 1), ("bab", 1), ("bab", 3)])


@pytest.mark.parametrize("n_wanted", [0, 1, 300])
def test_vocabulary_postings_match_filtered_full_index(spark, n_wanted):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abcdefgKkSs0189_-^&[]\\. \néK", k=200)) for _ in range(50)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    all_postings = collect_rows(trigrams.build_postings(docs_df))
    vocabulary = set(
        rng.sample(sorted({trigram for trigram, _ in all_postings}), n_wanted)
    )
    assert_same_rows(
        collect_rows(trigrams.build_postings(docs_df, vocabulary)),
        [x for x in all_postings if x[0] in vocabulary],
    )


def test_query_reports_spans_and_digests_without_python_udfs(spark, medium_data):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)

    expected = []
    for row in read_table_rows(medium_data, "documents"):
        generic_spans = brute_force.secrets(row["text"], GENERIC_RULES)
        counts = [
            sum(span[1] == rule_idx for span in generic_spans) for rule_idx in range(3)
        ]
        digest = hashlib.sha256(format_spans(generic_spans).encode()).hexdigest()
        all_spans = format_spans(brute_force.secrets(row["text"], RULES))
        expected.append((row["doc_id"], *counts, digest, all_spans))
    result_df = queries.secret_findings(spark, medium_data)
    assert "Python" not in physical_plan(result_df)
    assert_same_rows(collect_rows(result_df), expected)
