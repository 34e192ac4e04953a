"""Physical plan tests for scan and shuffle behaviour that query results cannot reveal."""

import re

import pytest

from cohortlab.jobs import score
from cohortlab.models.release import build_request_features
from cohortlab.operators import profiling, requests
from cohortlab.plans import assessment, history, inputs, loading, preparation
from cohortlab.sources import releases, schemas
from cohortlab.streaming.plumbing import deduplicate_stream
from cohortlab.workspace import TASK_ROWS, materialise, setting
from tests.support import physical_plan


def get_scanned_columns(df) -> set[str]:
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return set(re.findall(r"(\w+):", schema))


def get_shuffle_inputs(df) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan(df))


def test_cleaning_shuffles_once_and_prunes_unused_text_columns(spark, small_data):
    (shuffle_input,) = get_shuffle_inputs(
        preparation.people_features(spark, small_data)
    )
    assert "final_worth" in shuffle_input
    assert "notes" not in shuffle_input and "person_name" not in shuffle_input


def test_scans_prune_unused_columns(spark, small_data):
    required_columns = {"record_id", "final_worth", "category", "age"}
    assert (
        get_scanned_columns(loading.imputed_ages(spark, small_data)) == required_columns
    )
    assert "file_text" not in get_scanned_columns(
        history.artifact_check(spark, small_data)
    )
    assert "probability" not in get_scanned_columns(
        assessment.regressor_metrics(spark, small_data)
    )


def test_filters_are_pushed_down_and_json_is_parsed_once(spark, small_data):
    validated_df = score.read_validated_requests(
        spark, schemas.SCORE_REQUESTS.path(small_data), score.WORTH_ENDPOINT
    )
    for df, pushed_filter in [
        (requests.accepted(validated_df), "EqualTo(endpoint,/predict/worth)"),
        (
            history.run_summary_table(spark, small_data),
            "EqualTo(file_name,metrics.json)",
        ),
    ]:
        assert pushed_filter in physical_plan(df)
        assert physical_plan(df).count("parseJson") == 1


def test_splitting_encoding_and_scoring_do_not_shuffle(spark, small_data):
    assert not get_shuffle_inputs(preparation.train_only_encode(spark, small_data))
    release = releases.load(spark, small_data)
    validated_df = materialise(
        score.read_validated_requests(spark, schemas.SCORE_REQUESTS.path(small_data))
    )
    countries = inputs.countries(spark, small_data)
    encoded_df = build_request_features(
        requests.accepted(validated_df), countries, release.encoder
    )
    assert not get_shuffle_inputs(release.with_replies(encoded_df))


def test_small_median_lookup_is_broadcast_for_large_input(spark, small_data):
    with setting(spark, TASK_ROWS, "200"):
        assert len(get_shuffle_inputs(inputs.clean(spark, small_data, "age"))) == 1


def test_correlations_do_not_explode_rows_per_column_pair(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        profiling, "materialise", lambda df: captured_dfs.append(df) or df
    )
    input_df = spark.range(0, 5000, 1, 2).selectExpr(
        "id AS a", "1e12 - id AS b", "0.1 AS c"
    )
    actual = {
        row[:2]: row.correlation
        for row in profiling.correlations(input_df, "abc").collect()
    }
    assert actual == {("b", "a"): pytest.approx(-1), ("c", "a"): None, ("c", "b"): None}
    assert (
        "Generate" not in physical_plan(captured_dfs[0])
        and captured_dfs[0].count() == 2 * 3
    )


def test_stream_deduplication_passes_only_keys_to_python_udf(spark, small_data):
    plan = physical_plan(
        deduplicate_stream(inputs.read_raw_people(spark, small_data), ["record_id"])
    )
    assert re.search(r"is_first\(record_id#\d+L\)", plan) and "MapInArrow" not in plan
