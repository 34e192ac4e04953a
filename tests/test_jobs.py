"""End-to-end tests for the batch jobs, run through their public entry points."""

import json
import shutil

import numpy as np
import pandas as pd
import pytest

from cohortlab import cli
from cohortlab.jobs import audit, dashboard, explore, score, study, train
from cohortlab.models import search
from cohortlab.operators import features
from cohortlab.plans import (
    inputs,
    scoring,
    scoring_sql,
)
from cohortlab.plans.preparation_sql import PEOPLE_FEATURES
from cohortlab.sources import releases, schemas
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, run_sql_to_pandas


def build_job_paths(data_dir, output_dir) -> dict[str, str]:
    return {
        "people": schemas.PEOPLE.path(data_dir),
        "countries": schemas.COUNTRIES.path(data_dir),
        "output": str(output_dir),
    }


def run_cli_job(job: str, *flags: str, **options: str) -> int:
    return cli.main(
        [job, *flags, *(f"--{name}={value}" for name, value in options.items())]
    )


@pytest.fixture(scope="module", autouse=True)
def short_trials():
    """Limit tuning trials to a few trees, which is enough to exercise the job workflows."""
    with pytest.MonkeyPatch.context() as patch:
        for space in (search.CLASSIFIER_SPACE, search.REGRESSOR_SPACE):
            patch.setitem(space, "n_trees", search.ParamRange(5, 15))
        yield


@pytest.fixture(scope="module")
def run_folder(spark, small_data, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("runs") / "first run"
    assert (
        run_cli_job(
            "train",
            "--trials=2",
            "--folds=2",
            "--k=3",
            **build_job_paths(small_data, run_dir),
        )
        == 0
    )
    return run_dir


def test_train_writes_manifest_reports_and_trials(run_folder):
    assert (
        json.loads((run_folder / "feature_cols.json").read_text())
        == features.feature_lists()
    )
    saved_metrics = json.loads((run_folder / "metrics.json").read_text())
    test_metrics = saved_metrics["classifier"]["test"]
    confusion_matrix = np.array(test_metrics["confusion_matrix"])
    assert confusion_matrix.trace() / confusion_matrix.sum() == test_metrics["accuracy"]
    assert (
        test_metrics["classification_report"]["Self-Made"]["f1"] == test_metrics["f1"]
    )
    assert saved_metrics["clusterer"]["n_clusters"] == 3
    assert len(pd.read_parquet(run_folder / "metrics")) == 25
    assert list(pd.read_parquet(run_folder / "reg_trials")["fold_scores"].map(len)) == [
        2,
        2,
    ]
    assert pd.read_parquet(run_folder / "clean_audit")["repeats_removed"].item() > 0


def test_reloaded_models_reproduce_saved_metrics(spark, small_data, run_folder):
    saved_metrics = json.loads((run_folder / "metrics.json").read_text())
    release = releases.load(spark, str(run_folder))
    encoded_df, encoder = inputs.split_and_encode(spark, small_data)
    assert_same_rows(
        collect_rows(release.encoder.codes.rows), collect_rows(encoder.codes.rows)
    )
    people = encoded_df.toPandas()
    for model, name, target, metric, metric_fn in [
        (release.classifier, "classifier", "self_made", "roc_auc", brute_force.roc_auc),
        (release.regressor, "regressor", "log_worth", "r2", brute_force.r2),
    ]:
        test_set = people.loc[
            people["split_name"] == "test", [target, *model.features]
        ].dropna()
        predicted = np.array(
            [brute_force.margin(model, row[1:]) for row in test_set.to_numpy()]
        )
        assert saved_metrics[name]["test"][metric] == pytest.approx(
            metric_fn(test_set[target], predicted)
        )
    scaler = release.segmenter.scaler
    points = (
        (people[scaler.features].dropna() - scaler.means) / scaler.scales
    ).to_numpy()
    labels = brute_force.squared_distances(points, release.segmenter.centres).argmin(
        axis=1
    )
    assert release.silhouette == pytest.approx(brute_force.silhouette(points, labels))
    assert len(release.segmenter.projection.loadings) == 2


def test_requests_are_scored_on_the_training_scale(
    spark, small_data, run_folder, tmp_path
):
    requests_path = schemas.SCORE_REQUESTS.path(small_data)
    countries_path = schemas.COUNTRIES.path(small_data)
    responses = score.run(
        spark, str(run_folder), requests_path, str(tmp_path), countries_path
    ).toPandas()
    people = run_sql_to_pandas(PEOPLE_FEATURES, small_data)
    assert responses.notna().all(axis=None)
    assert set(responses["prediction"]) == {0, 1} and set(responses["segment"]) == {
        0,
        1,
        2,
    }
    assert responses["log_worth_predicted"].mean() == pytest.approx(
        people["log_worth"].mean(), abs=0.15
    )


def test_backtest_explain_and_what_if_jobs_on_trained_run(
    spark, small_data, run_folder, tmp_path
):
    people_options = build_job_paths(small_data, tmp_path) | {"release": run_folder}
    request_options = {
        name: path for name, path in people_options.items() if name != "people"
    }
    assert (
        run_cli_job("backtest", **people_options)
        == run_cli_job("explain", **people_options)
        == 0
    )
    assert (
        run_cli_job(
            "what-if",
            requests=schemas.SCORE_REQUESTS.path(small_data),
            **request_options,
        )
        == 0
    )

    def read_output(name: str) -> pd.DataFrame:
        return pd.read_parquet(tmp_path / name)

    model = releases.load(spark, str(run_folder)).classifier
    people = (
        inputs.split_and_encode(spark, small_data)[0].toPandas().set_index("record_id")
    )
    people = people.dropna(subset=list(model.features)).sort_index()
    margins = [
        brute_force.margin(model, row)
        for row in people[list(model.features)].to_numpy()
    ]
    by_record = (
        read_output("contributions").query("model_name == 'clf'").groupby("record_id")
    )
    assert np.allclose(
        by_record["contribution"].sum() + by_record["base_value"].first(), margins
    )
    accuracy = (
        (people["self_made"] == np.greater(margins, 0))
        .groupby(people["continent"])
        .mean()
    )
    assert np.allclose(
        read_output("backtest").sort_values("continent")["accuracy"], accuracy
    )
    assert (
        len(read_output("importance")) == 13
        and len(read_output("age_sensitivity")) == 76
    )
    assert len(read_output("scenario_grid").dropna()) == 399 * 76 * 2


def test_incomplete_run_fails_scoring_and_is_reported_by_audit(
    spark, small_data, run_folder, tmp_path, capsys
):
    incomplete_dir = run_folder.parent / "broken"
    shutil.copytree(
        run_folder,
        incomplete_dir,
        ignore=shutil.ignore_patterns("regressor.model", "metrics.json"),
    )
    requests_path = schemas.SCORE_REQUESTS.path(small_data)
    assert (
        run_cli_job(
            "score",
            release=incomplete_dir,
            requests=requests_path,
            output=tmp_path / "scores",
        )
        == 2
    )
    assert "missing: regressor.model, metrics.json" in capsys.readouterr().err

    audit_df = audit.run(spark, str(run_folder.parent), str(tmp_path))
    expected = [
        ("first run", "ok", ""),
        ("broken", "unavailable", "regressor.model,metrics.json"),
    ]
    assert_same_rows(
        collect_rows(audit_df.select("run_id", "status", "missing_files")), expected
    )
    assert set(pd.read_parquet(tmp_path / "manifests")["status"]) == {"ok"}
    metrics_df = spark.read.parquet(str(tmp_path / "metrics")).drop("run_id")
    assert_same_rows(
        collect_rows(metrics_df),
        collect_rows(spark.read.parquet(str(run_folder / "metrics"))),
    )


@pytest.mark.parametrize(
    "job", ["clean", "explore", "dashboard", "train", "study", "stream-clean"]
)
def test_missing_input_error_includes_path(spark, tmp_path, capsys, job):
    assert run_cli_job(job, people=tmp_path / "nobody", output=tmp_path) == 2
    assert "nobody" in capsys.readouterr().err


def test_train_reload_score_returns_complete_and_consistent_responses(
    spark, small_data
):
    responses = (
        scoring.train_reload_score(spark, small_data).toPandas().set_index("request_id")
    )
    requests = run_sql_to_pandas(scoring_sql.REQUEST_FEATURES, small_data).set_index(
        "request_id"
    )
    assert sorted(responses.index) == sorted(requests.index) and responses.notna().all(
        axis=None
    )
    assert (responses["prediction"] == (responses["probability"] > 0.5)).all()
    assert np.allclose(
        1000 * responses["worth_billion_usd"],
        np.expm1(responses["log_worth_predicted"]),
    )
    by_features = responses.groupby(
        [requests[name] for name in ("final_worth", "age", *features.ENCODED_COLUMNS)]
    )
    assert by_features.size().max() > 1 and by_features.nunique().max(axis=None) == 1


def test_study_metrics_match_output_tables(spark, small_data, tmp_path):
    result_df = study.run(
        spark,
        **build_job_paths(small_data, tmp_path),
        options=train.TrainingOptions(trials=1, folds=2),
    )
    metrics = {
        (model, metric): value for model, _, metric, value in result_df.collect()
    }
    assert len(metrics) == 27

    def read_output(name: str) -> pd.DataFrame:
        return pd.read_parquet(tmp_path / name)

    for model, name in [("classifier", "clf"), ("regressor", "reg")]:
        n_test_rows = (
            read_output(f"{name}_splits")
            .query("split_name == 'test'")["n_people"]
            .sum()
        )
        for feature, contributions in read_output(f"{name}_contributions").groupby(
            "feature"
        )["contribution"]:
            assert len(contributions) == n_test_rows
            assert metrics[model, f"importance_{feature}"] == pytest.approx(
                contributions.abs().mean()
            )
    confusion_matrix = read_output("confusion_matrix")
    n_correct = confusion_matrix.query("actual_label == predicted_label")[
        "n_rows"
    ].sum()
    assert (
        metrics["classifier", "accuracy"]
        == n_correct / confusion_matrix["n_rows"].sum()
    )
    assert metrics["regressor", "r2"] == pytest.approx(
        read_output("actual_vs_predicted")["r2"][0]
    )
    k = read_output("segment_counts").query("chosen")["k"].item()
    assert metrics["clusterer", "n_clusters"] == k
    assert read_output("segment_scatter")["segment"].nunique() == k
    assert len(read_output("segment_profiles")) == 7 * k
