"""Tests for loading a model release stored as tables and using it for scoring and explanations."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cohortlab.errors import MissingInputError
from cohortlab.jobs import score
from cohortlab.plans import assessment, scoring, scoring_sql
from cohortlab.plans.inputs_sql import FEATURES_CTE, SAVED_RELEASE_CTE, coded
from cohortlab.sources import releases, schemas
from tests import brute_force
from tests.support import (
    assert_same_rows,
    copy_data_dir_with_overrides,
    collect_rows,
    run_sql_to_pandas,
    read_table_rows,
)


@pytest.fixture(scope="module")
def release(spark, small_data):
    return releases.load(spark, small_data)


@pytest.fixture(scope="module")
def people(small_data) -> pd.DataFrame:
    sql = f"WITH {FEATURES_CTE}, {SAVED_RELEASE_CTE} {coded('feature_table', 'saved_codes')}"
    return run_sql_to_pandas(sql, small_data).set_index("record_id").sort_index()


def margins(model, df: pd.DataFrame) -> np.ndarray:
    return model.margins(df[list(model.features)].to_numpy(float).T)


def test_load_reports_all_missing_tables(spark, small_data, tmp_path):
    file_name = schemas.SAVED_MANIFEST.file_name
    (tmp_path / file_name).write_bytes(Path(small_data, file_name).read_bytes())
    with pytest.raises(MissingInputError) as exc_info:
        releases.load(spark, str(tmp_path), with_segments=False)
    assert exc_info.value.missing == [
        "saved_vocabularies.parquet",
        "saved_trees.parquet",
    ]


@pytest.mark.parametrize(
    ("table", "column", "entry"),
    [
        ("saved_manifest", "model_name", "cluster"),
        ("saved_trees", "model_name", "reg"),
        ("saved_vocabularies", "field_name", "gender"),
        ("saved_segments", "feature", "age"),
    ],
)
def test_load_reports_missing_entry(spark, small_data, tmp_path, table, column, entry):
    rows = [row for row in read_table_rows(small_data, table) if row[column] != entry]
    with pytest.raises(MissingInputError, match=f"{table} is missing: {entry}"):
        releases.load(
            spark, copy_data_dir_with_overrides(small_data, tmp_path, **{table: rows})
        )


def test_load_rejects_model_exceeding_size_limit(spark, small_data, monkeypatch):
    monkeypatch.setattr(releases, "MAX_MODEL_BYTES", 5000)
    with pytest.raises(ValueError, match="saved_trees exceeds"):
        releases.load(spark, small_data)


def test_score_writes_nested_responses_and_rejection_reasons(
    spark, small_data, tmp_path
):
    requests_path = schemas.SCORE_REQUESTS.path(small_data)
    countries_path = schemas.COUNTRIES.path(small_data)
    scored_rows = score.run(
        spark, small_data, requests_path, str(tmp_path), countries_path
    ).collect()
    lines = [
        line
        for path in tmp_path.glob("replies/*.json")
        for line in path.read_text().splitlines()
    ]
    responses = {
        response.pop("request_id"): response for response in map(json.loads, lines)
    }
    assert len(lines) == len(scored_rows)
    assert responses == {
        row.request_id: {
            "self_made": {
                "probability": row.probability,
                "prediction": row.prediction,
                "label": row.label,
            },
            "worth": {
                "log_worth_predicted": row.log_worth_predicted,
                "worth_billion_usd": row.worth_billion_usd,
                "selfMade_used": row.prediction,
            },
            "cluster": {
                "cluster": row.segment,
                "n_clusters": 4,
                "silhouette": row.silhouette,
            },
        }
        for row in scored_rows
    }
    expected = run_sql_to_pandas(scoring_sql.REQUEST_VALIDATION, small_data).query(
        "not is_valid"
    )
    rejected = pd.read_parquet(tmp_path / "rejected")
    assert_same_rows(
        *[
            df[["request_id", "reasons"]].to_numpy().tolist()
            for df in (rejected, expected)
        ]
    )


def test_age_sensitivity_matches_scoring_every_request_at_every_age(
    spark, small_data, release
):
    requests = run_sql_to_pandas(scoring_sql.REQUEST_FEATURES, small_data)
    expected = []
    baseline_predictions = margins(release.classifier, requests) > 0
    for age in range(25, 101):
        scenario = requests.assign(
            age=age, wealth_per_decade=requests["final_worth"] / (age / 10)
        )
        margin = margins(release.classifier, scenario)
        worth_billions = (
            np.expm1(margins(release.regressor, scenario.assign(self_made=margin > 0)))
            / 1000
        )
        prediction_counts = (margin > 0).sum(), (
            (margin > 0) != baseline_predictions
        ).sum()
        expected.append(
            (
                age,
                len(scenario),
                np.mean(1 / (1 + np.exp(-margin))),
                worth_billions.mean(),
                *prediction_counts,
            )
        )
    assert_same_rows(collect_rows(scoring.age_sensitivity(spark, small_data)), expected)


def test_shap_values_sum_to_margins_and_match_feature_importance(
    spark, small_data, release, people
):
    actual = assessment.feature_contributions(spark, small_data).toPandas()
    ranking = (
        assessment.feature_importance(spark, small_data).toPandas().sort_values("place")
    )
    for name, model in [("clf", release.classifier), ("reg", release.regressor)]:
        features = list(model.features)
        model_rows = actual[actual["model_name"] == name]
        complete_cases = people[features].dropna()
        pivoted = model_rows.pivot(index="record_id", columns="feature")
        contributions = pivoted["contribution"][features]
        assert np.allclose(pivoted["feature_value"][features], complete_cases)
        assert np.allclose(
            contributions.sum(axis=1) + model_rows["base_value"].unique(),
            margins(model, complete_cases),
        )
        for record_id in complete_cases.index[:2]:
            expected = brute_force.shapley_values(
                model, complete_cases.loc[record_id].to_list()
            )
            assert list(contributions.loc[record_id]) == pytest.approx(
                expected, abs=1e-11
            )
        importance = contributions.abs().mean().sort_values(ascending=False)
        model_ranking = ranking[ranking["model_name"] == name]
        assert list(model_ranking["feature"]) == list(importance.index)
        assert np.allclose(model_ranking["importance"], importance)


def test_saved_segment_quality_matches_reference(spark, small_data, release, people):
    scaler = release.segmenter.scaler
    points = (
        (people[scaler.features].dropna() - scaler.means) / scaler.scales
    ).to_numpy()
    labels = brute_force.squared_distances(points, release.segmenter.centres).argmin(
        axis=1
    )
    expected = brute_force.davies_bouldin(points, labels), brute_force.silhouette(
        points, labels
    )
    actual = assessment.segment_quality_sampled(spark, small_data).first()
    assert actual == pytest.approx((len(points), 4, *expected))
