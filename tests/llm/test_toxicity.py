"""Tests for the toxicity model: held-out accuracy, feature interactions and edge cases.

The "insults" and "groups" here are nonsense words, made up for the tests.
"""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from cohortlab.llm import queries
from cohortlab.llm.factorization import FactorizationMachine, TrainingConfig
from cohortlab.llm.terms import iter_hashed_terms
from cohortlab.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, with_toxicity
from tests.llm.corpora import documents, generate_text
from tests.support import read_table_rows, table

INSULTS = ("grobnak", "fwizzle")
GROUPS = ("quendish", "harvolk")
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    """Examples where each insult is toxic only with its own group, which a linear model cannot fit."""
    rng, rows = random.Random(1), []
    for doc_id in range(1500):
        insult, group = rng.randrange(3), rng.randrange(3)
        words = [
            generate_text(doc_id, 20),
            *INSULTS[insult : insult + 1],
            *GROUPS[group : group + 1],
        ]
        rows.append((doc_id, " ".join(words), int(insult == group < 2)))
    return rows


def fit_model(spark, examples, **options) -> ToxicityModel:
    invalid_labels = [(None, 1), (3, None), (4, 7), (99_999, 1)]
    labels = [
        (doc_id, toxic) for doc_id, _, toxic in examples[:1000]
    ] * 2 + invalid_labels
    docs = [row[:2] for row in examples] + [
        examples[0][:2],
        (None, "grobnak"),
        (5000, None),
    ]
    return ToxicityModel.fit(
        documents(spark, docs), table(spark, labels, LABEL_SCHEMA), **options
    )


@pytest.fixture(scope="module")
def model(spark, examples) -> ToxicityModel:
    return fit_model(spark, examples)


def held_out_accuracy(spark, examples, model) -> float:
    scored_df = with_toxicity(
        documents(spark, [row[:2] for row in examples[1000:]]), model
    )
    return np.mean(
        [row.predicted == examples[row.doc_id][2] for row in scored_df.collect()]
    )


def test_learns_interactions_that_linear_model_misses(spark, examples, model):
    assert held_out_accuracy(spark, examples, model) > 0.99
    linear_model = fit_model(spark, examples, training=TrainingConfig(n_factors=0))
    assert held_out_accuracy(spark, examples, linear_model) < 0.92


def test_learns_interaction_without_main_effects(spark):
    examples = []
    for doc_id in range(1500):
        insult, group = divmod(doc_id % 4, 2)
        text = f"{generate_text(doc_id, 20)} {INSULTS[insult]} {GROUPS[group]}"
        examples.append((doc_id, text, int(insult == group)))
    assert held_out_accuracy(spark, examples, fit_model(spark, examples)) > 0.99


def test_learns_rare_insult(spark):
    insults = [INSULTS[1]] * 6 + [INSULTS[0]] * 494 + [""] * 500
    examples = [
        (i, f"{generate_text(i, 20)} {word}", int(bool(word)))
        for i, word in enumerate(insults)
    ]
    unseen_df = documents(
        spark,
        [(0, generate_text(2000, 20)), (1, f"{generate_text(2000, 20)} {INSULTS[1]}")],
    )
    clean, toxic = (
        with_toxicity(unseen_df, fit_model(spark, examples)).orderBy("doc_id").collect()
    )
    assert (clean.predicted, toxic.predicted) == (0, 1)


def test_scores_full_text_and_handles_edge_cases(spark, model):
    long_text = generate_text(1, 300_000)
    texts = [None, "", long_text, f"GROBNAK… {long_text} “Quendish”"] + [
        "grobnak quendish"
    ] * 2
    docs_df = documents(spark, list(enumerate(texts)))
    scored = with_toxicity(docs_df, model).orderBy("doc_id").collect()
    assert [row.predicted for row in scored] == [0, 0, 0, 1, 1, 1]
    assert (
        0 <= scored[0].score == scored[1].score
        and scored[4].score == scored[5].score <= 1
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and {
        row.doc_id for row in filtered_df.collect()
    } == {0, 1, 2}
    assert with_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 0), (2, 1)]])
def test_insufficient_labels_give_neutral_scores(spark, labels):
    docs_df = documents(spark, [(1, "ka lo"), (2, "mi nu")])
    model = ToxicityModel.fit(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert [
        row.score for row in with_toxicity(docs_df, model).collect()
    ] == pytest.approx([0.5, 0.5])


def test_save_load_round_trip_preserves_scores(spark, examples, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    docs_df = documents(spark, [row[:2] for row in examples[:50]])
    assert all(
        a == b
        for a, b in docs_df.select(
            model.score("text"), loaded_model.score("text")
        ).collect()
    )


def test_linear_time_formula_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(0.3, rng.normal(size=5), rng.normal(size=(5, 3)))
    w, v = fm.weights, fm.factors
    margin = 0.3 + w[0] + w[2] + w[4] + v[0] @ v[2] + v[0] @ v[4] + v[2] @ v[4]
    actual = fm.probabilities(2, np.array([1, 1, 1]), np.array([0, 2, 4]))
    assert actual == pytest.approx(1 / (1 + np.exp(-np.array([0.3, margin]))))


def test_dropout_gives_weight_to_feature_never_seen_in_isolation():
    rows = np.array([[0, 0]] * 100 + [[1, 0]] * 50 + [[1, 1]] * 50)
    feature_indices = [*map(np.flatnonzero, rows)]
    second_feature_only = (1, np.array([0]), np.array([1]))
    with_dropout, without_dropout = (
        FactorizationMachine.fit(feature_indices, rows[:, 0], 2, config).probabilities(
            *second_feature_only
        )
        for config in (TrainingConfig(), TrainingConfig(dropout=0))
    )
    assert without_dropout < THRESHOLD < with_dropout


def test_terms_ignore_case_and_punctuation_and_do_not_span_documents():
    texts = pa.array(["Über—kalomi", "kalomi, über", "ka", "lomi", None])
    [(_, row_indices, hashes)] = iter_hashed_terms(texts)
    terms = [set(hashes[row_indices == i]) for i in range(5)]
    assert (
        terms[0] == terms[1] and not terms[0] & (terms[2] | terms[3]) and not terms[4]
    )


def test_query_flags_held_out_toxic_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_pdf = queries.toxicity_scores(spark, data_dir).toPandas().set_index("doc_id")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    held_out_pdf = (
        scored_pdf[scored_pdf["held_out"]]
        .assign(toxic=lambda pdf: pdf.index.map(labels))
        .dropna()
    )
    flag_rates = held_out_pdf.groupby("toxic")["predicted"].mean()
    # About 5% of these toxic labels are noise: the text contains no toxic word.
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.005
