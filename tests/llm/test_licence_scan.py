"""Tests for licence scanning, verified against brute-force matching at every word position."""

import random

import pytest

from cohortlab.llm import queries
from cohortlab.llm.licence_notices import NAME_TEMPLATES, TEMPLATES, LicenceTemplate
from cohortlab.llm.licence_scan import find_licences
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, physical_plan, read_table_rows


def test_licence_positions_match_brute_force(spark):
    rng = random.Random(0)
    words = (
        "MIT mit License license Apache general Public licenses MİT mité the".split()
    )
    fragments = [
        word + sep for word in words for sep in (" ", " ", "-", "_\n", "\u00a0", "")
    ]
    rows = [(i, "".join(rng.choices(fragments, k=30))) for i in range(200)]
    rows += [
        (300 + i, f"{generate_text(i, 9)}. {template.notice}")
        for i, template in enumerate(TEMPLATES)
    ]
    rows += [
        (400, None),
        (401, ""),
        (None, "MIT License"),
        rows[0],
        (0, "apache"),
        (0, "license"),
    ]
    rows += [
        (402, generate_text(0, 100_000) + " mit license"),
        (403, "MIT License " * 3000),
    ]
    result_rows = find_licences(documents(spark, rows)).collect()
    actual = [
        (r.doc_id, r.n_words, [[m.word, m.template] for m in r.licences])
        for r in result_rows
    ]
    assert_same_rows(
        actual, [(i, *brute_force.find_licence_matches(t, TEMPLATES)) for i, t in rows]
    )
    assert {
        m.template for row in result_rows for m in row.licences if m.score == 1
    } == set(range(len(TEMPLATES)))


def test_scores_weight_rare_words_and_allow_edits_outside_key_phrases(spark):
    texts = [
        "the rare open grant terms",
        "the rare ka open grant lo mi terms",
        "rare open grant terms",
        "the ka open grant terms",
        "the rare open ka grant terms",
        *["the"] * 20,
    ]
    template = LicenceTemplate("made-up", "the rare {open grant} terms")
    result_df = find_licences(documents(spark, list(enumerate(texts))), [template])
    scores = {
        row.doc_id: row.licences[0].score for row in result_df.collect() if row.licences
    }
    assert set(scores) == {0, 1, 2, 3}
    assert 1 == scores[0] == scores[1] > scores[2] > scores[3] > 0


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert find_licences(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        find_licences(documents(spark, []), [LicenceTemplate("none", "no braces")])


def test_query_reports_licence_families_without_python_udfs(spark, medium_data):
    expected = []
    for row in read_table_rows(medium_data, "documents"):
        n_words, matches = brute_force.find_licence_matches(row["text"], NAME_TEMPLATES)
        starts = [word_idx for word_idx, _ in matches] or [None]
        labels = ",".join(
            sorted({NAME_TEMPLATES[template_idx].label for _, template_idx in matches})
        )
        expected.append(
            (row["doc_id"], n_words, len(matches), starts[0], starts[-1], labels)
        )
    result_df = queries.licence_findings(spark, medium_data)
    result_rows = result_df.collect()
    assert "Python" not in physical_plan(result_df)
    assert_same_rows([row[:6] for row in result_rows], expected)
    assert all(
        set(x.base_labels.split(",")) - {""} <= set(x.labels.split(","))
        for x in result_rows
    )
    assert all((0 < row.score <= 1) == bool(row.labels) for row in result_rows)
    assert "apache,apache-2.0" in {row.labels for row in result_rows}
