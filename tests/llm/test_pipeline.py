"""End-to-end tests for the corpus pipeline, checking each stage on typical and edge-case rows."""

import corpus_pipeline
from cohortlab.llm import queries
from cohortlab.llm.secret_scan import RULES
from cohortlab.llm.staging import stage
from tests.llm import brute_force
from tests.llm.corpora import generate_text, add_conflicting_columns
from tests.llm.test_packing import assert_valid_packing
from tests.support import (
    assert_same_rows,
    copy_data_dir_with_overrides,
    records,
    read_table_rows,
)


def test_each_stage_processes_full_output_of_previous_stage(spark, medium_data):
    docs = read_table_rows(medium_data, "documents")
    docs += [
        {},
        {"doc_id": -1, "text": ""},
        {"doc_id": -2, "text": generate_text(0, 30_000)},
        docs[1],
    ]
    current_df = add_conflicting_columns(records(spark, docs, queries.DOCUMENTS))
    stage_dfs = []
    for name, transform in corpus_pipeline.STAGES:
        current_df = stage(transform(spark, current_df, medium_data), name)
        stage_dfs.append(current_df)
    assert {tuple(df.dtypes) for df in stage_dfs[:-1]} == {
        tuple(records(spark, [], queries.DOCUMENTS).dtypes)
    }
    non_toxic, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs[:-1])

    retained_ids = {row.doc_id for row in non_toxic}
    labels = read_table_rows(medium_data, "labels")
    clean_ids, toxic_ids = (
        {x["doc_id"] for x in labels if x["toxic"] == label} for label in (0, 1)
    )
    assert len(clean_ids & retained_ids) > 0.98 * len(clean_ids) and len(
        toxic_ids & retained_ids
    ) < 0.2 * len(toxic_ids)

    fingerprints = [brute_force.simhash(row.text) for row in non_toxic]
    roots = brute_force.connected_components(
        [x.doc_id for x in non_toxic],
        brute_force.find_near_duplicate_pairs(fingerprints, 2),
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(set(roots))

    expected_redacted = [
        (x.doc_id, brute_force.redact_text(x.text, RULES, "<REDACTED>"))
        for x in deduplicated
    ]
    assert_same_rows([row[:2] for row in redacted], expected_redacted)
    changed_rows = [row for row in redacted if "<REDACTED>" in row.text]
    assert changed_rows and all(row.n_chars == len(row.text) for row in changed_rows)

    assert set(mixed) <= set(redacted) and len(set(mixed)) < len(mixed)
    packed_pdf = stage_dfs[-1].toPandas()
    assert sorted(packed_pdf[packed_pdf["piece"] == 0]["doc_id"]) == sorted(
        row.doc_id for row in mixed
    )
    assert_valid_packing(packed_pdf, queries.SEQUENCE_TOKENS)


def test_empty_corpus_returns_no_rows(spark, small_data, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, copy_data_dir_with_overrides(small_data, tmp_path, documents=[])
        ).count()
        == 0
    )
