"""Tests for fitting, tuning, applying and explaining tree ensembles."""

from dataclasses import asdict, replace

import numpy as np
import pandas as pd
import pytest

from cohortlab.models import boosting, search
from cohortlab.models.search import ParamRange
from cohortlab.models.settings import BoostingParams
from cohortlab.models.shapley import Explainer
from cohortlab.models.trees import TreeEnsemble
from cohortlab.models.validation import CrossValidation
from cohortlab.operators.features import ModelInputs
from cohortlab.plans import modelling
from cohortlab.workspace import TASK_ROWS, run_concurrently, setting
from tests import brute_force

FEATURES = ("a", "b", "c")
BINARY_INPUTS = ModelInputs("binary", FEATURES, "flag", is_binary=True)
REGRESSION_INPUTS = ModelInputs("numeric", FEATURES, "amount")
PARAMETRIZE_MODELS = pytest.mark.parametrize(
    "model", [BINARY_INPUTS, REGRESSION_INPUTS], ids=lambda model: model.name
)
FAST_SETTINGS = BoostingParams(
    n_trees=6, max_depth=3, learning_rate=0.3, min_child_weight=25
)

STUMP = [
    (0, 1.0, 1, 2, 0.0, 10.0),
    (-1, 0.0, -1, -1, -1.0, 4.0),
    (-1, None, None, None, 2.0, 6.0),
]


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.integers(0, [12, 9, 3], (3000, 3)) / 2 - 1, columns=FEATURES)
    signal = np.sin(pdf["a"]) + pdf["b"] * pdf["c"]
    return pdf.assign(
        id=range(len(pdf)),
        amount=5 + signal + rng.normal(0, 0.7, len(pdf)),
        flag=(2 * signal + 1 > rng.logistic(size=len(pdf))).astype(int),
        split_name=rng.choice(["train", "val", "test"], len(pdf), p=[0.7, 0.15, 0.15]),
        fold=rng.integers(3, size=len(pdf)),
    )


def margins(model: TreeEnsemble, pdf: pd.DataFrame) -> np.ndarray:
    return model.margins(pdf[list(model.features)].to_numpy().T)


def test_early_stopping_returns_best_tree_count():
    assert boosting.find_best_tree_count([5, 4, *[4] * 19, 3]) == 22
    losses = iter([5, 4, *[4] * 20, 3])
    assert boosting.find_best_tree_count(losses) == 2
    assert list(losses) == [3]


def test_value_at_threshold_goes_to_right_child():
    model = TreeEnsemble.from_nodes(["x"], 0.5, [STUMP, [(-1, 0.0, -1, -1, 10.0, 1.0)]])
    assert list(model.margins(np.array([[0.99, 1.0, np.inf, -np.inf]]))) == [
        9.5,
        12.5,
        12.5,
        9.5,
    ]


@pytest.mark.parametrize("n_splits", [0, 1, 7, 31, 32, 200])
def test_small_trees_use_columnar_scoring_and_margins_match_brute_force(
    monkeypatch, n_splits
):
    rng = np.random.default_rng(n_splits)
    splits = [
        (n % 3, rng.integers(5), 2 * n + 2, 2 * n + 1, 0, 1) for n in range(n_splits)
    ]
    leaves = [(-1, 0.0, -1, -1, value, 1) for value in rng.normal(size=n_splits + 1)]
    model = TreeEnsemble.from_nodes(FEATURES, 0.5, [splits + leaves])
    rows = rng.choice([*range(5), np.inf, -np.inf, np.nan], (500, 3))
    if n_splits < 32:
        monkeypatch.delattr("cohortlab.models.trees._by_paths")
    assert list(model.margins(rows.T)) == [
        brute_force.margin(model, row) for row in rows
    ]


@pytest.mark.parametrize(
    "root", [(0, 1.0, 0, 2, 0, 1), (0, 1.0, 1, 3, 0, 1), (1, 1.0, 1, 2, 0, 1)]
)
def test_rejects_invalid_tree_structure(root):
    with pytest.raises(ValueError, match="do not form a tree"):
        TreeEnsemble.from_nodes(["x"], 0.0, [[root, *STUMP[1:]]])


@PARAMETRIZE_MODELS
def test_subsampled_fit_is_independent_of_task_size_and_partitioning(
    spark, frame, model
):
    params = replace(
        FAST_SETTINGS,
        row_share=0.7,
        feature_share=0.6,
        min_gain=0.4,
        positive_weight=1.7,
    )
    baseline = boosting.fit(spark.createDataFrame(frame), model, "id", params)
    reordered_df = spark.createDataFrame(frame[::-1]).repartition(5)
    with setting(spark, TASK_ROWS, "100"):
        refitted = boosting.fit(reordered_df, model, "id", params)
    assert len(baseline.trees) == len(refitted.trees) > 1
    assert margins(refitted, frame) == pytest.approx(margins(baseline, frame))


def test_exported_trees_predict_on_target_scale(spark, frame):
    params = replace(FAST_SETTINGS, n_trees=25)
    df = spark.createDataFrame(frame)
    predictions = margins(boosting.fit(df, REGRESSION_INPUTS, "id", params), frame)
    assert np.std(frame["amount"] - predictions) == pytest.approx(0.7, abs=0.05)
    odds = np.exp(margins(boosting.fit(df, BINARY_INPUTS, "id", params), frame))
    assert np.mean(odds / (1 + odds)) == pytest.approx(frame["flag"].mean(), abs=0.02)
    assert not boosting.fit(df.where("split_name = 'val'"), BINARY_INPUTS, "id").trees


@PARAMETRIZE_MODELS
def test_fit_uses_val_split_only_for_early_stopping_and_ignores_test_split(
    spark, frame, model
):
    overfit_params = BoostingParams(
        n_trees=80, max_depth=5, learning_rate=0.9, row_share=0.7, min_child_weight=1
    )
    train_pdf, val_pdf = (
        frame[frame["split_name"] == name] for name in ("train", "val")
    )
    early_stopped, fully_trained = run_concurrently(
        spark,
        lambda: boosting.fit(spark.createDataFrame(frame), model, "id", overfit_params),
        lambda: boosting.fit(
            spark.createDataFrame(train_pdf[::-1]), model, "id", overfit_params
        ),
    )
    assert len(early_stopped.trees) < 60 and len(fully_trained.trees) == 80
    assert all(map(np.array_equal, early_stopped.trees, fully_trained.trees))

    def val_loss(n_trees: int) -> float:
        margin = margins(
            replace(fully_trained, trees=fully_trained.trees[:n_trees]), val_pdf
        )
        y_true = val_pdf[model.target]
        return np.mean(
            np.logaddexp(0, margin) - y_true * margin
            if model.is_binary
            else (y_true - margin) ** 2
        )

    assert len(early_stopped.trees) == boosting.find_best_tree_count(
        map(val_loss, range(1, 81))
    )


def test_classifier_performance_on_held_out_data(spark, medium_data):
    scored_pdf = modelling.classifier_fit(spark, medium_data).toPandas()
    test_pdf = scored_pdf[scored_pdf["split_name"] == "test"]
    base_rate = scored_pdf.loc[scored_pdf["split_name"] == "train", "self_made"].mean()

    def log_loss(probability) -> float:
        return -np.log(
            np.where(test_pdf["self_made"], probability, 1 - probability)
        ).mean()

    assert brute_force.roc_auc(test_pdf["self_made"], test_pdf["probability"]) > 0.78
    assert log_loss(test_pdf["probability"]) < log_loss(base_rate)
    assert (scored_pdf["prediction"] == (scored_pdf["probability"] > 0.5)).all()


def test_regressor_performance_on_held_out_data(spark, medium_data):
    test_pdf = (
        modelling.regressor_fit(spark, medium_data)
        .where("split_name = 'test'")
        .toPandas()
    )
    assert (
        0.1
        < brute_force.r2(test_pdf["log_worth"], test_pdf["log_worth_predicted"])
        < 0.5
    )
    assert np.allclose(
        test_pdf["worth_predicted"], np.exp(test_pdf["log_worth_predicted"]) - 1
    )


@pytest.mark.parametrize("space", [search.CLASSIFIER_SPACE, search.REGRESSOR_SPACE])
def test_sampled_params_are_distinct_reproducible_and_cover_search_space(space):
    candidates = search.sample_latin_hypercube(space, search.DEFAULT_TRIALS)
    assert (
        candidates
        == search.sample_latin_hypercube(space, 40)
        != search.sample_latin_hypercube(space, 40, seed=1)
    )
    assert len({params.learning_rate for params in candidates}) == 40
    assert max(params.n_trees for params in candidates) > 0.97 * space["n_trees"].high
    for params in map(asdict, candidates):
        assert all(
            bounds.low <= params[name] <= bounds.high for name, bounds in space.items()
        )


@PARAMETRIZE_MODELS
def test_fold_is_scored_by_model_trained_on_other_folds(spark, frame, model):
    candidates = [
        replace(FAST_SETTINGS, n_trees=2),
        replace(FAST_SETTINGS, row_share=0.7, feature_share=0.6),
    ]
    with setting(spark, TASK_ROWS, "100"):
        scores = CrossValidation(spark.createDataFrame(frame), model, "id", 3).scores(
            candidates
        )
    train_df = spark.createDataFrame(
        frame[frame["fold"] != 1].assign(split_name="train")
    )
    held_out_pdf = frame[frame["fold"] == 1]
    metric = brute_force.roc_auc if model.is_binary else brute_force.r2
    assert np.shape(scores) == (2, 3)
    for trial, params in enumerate(candidates):
        predictions = margins(boosting.fit(train_df, model, "id", params), held_out_pdf)
        assert scores[trial][1] == pytest.approx(
            metric(held_out_pdf[model.target], predictions), abs=1e-9
        )


def test_cross_validation_on_people_meets_minimum_scores(spark, medium_data):
    classifier_scores, regressor_scores = run_concurrently(
        spark,
        lambda: modelling.classifier_cross_validation(spark, medium_data).toPandas(),
        lambda: modelling.regressor_cross_validation(spark, medium_data).toPandas(),
    )
    assert (
        list(classifier_scores["fold"])
        == list(regressor_scores["fold"])
        == list(range(5))
    )
    assert (
        classifier_scores["roc_auc"].mean() >= 0.75
        and regressor_scores["r2"].mean() >= 0.06
    )


def test_cv_score_is_none_when_a_fold_score_is_undefined():
    assert search.Trial(FAST_SETTINGS, [0.9, None]).cv_score is None


def test_tuning_marks_best_trial(spark, frame):
    space = search.CLASSIFIER_SPACE | {"n_trees": ParamRange(2, 5)}
    result = search.tune(
        spark.createDataFrame(frame),
        BINARY_INPUTS,
        "id",
        trials=6,
        folds=3,
        space=space,
    )
    history = result.history.toPandas().set_index("trial").sort_index()
    assert list(history.index) == list(range(6))
    assert list(history["cv_score"]) == pytest.approx(
        list(history["fold_scores"].map(np.mean))
    )
    assert list(history.index[history["is_best"]]) == [history["cv_score"].idxmax()]
    assert history.loc[history["is_best"], list(space)].to_dict("records") == [
        asdict(result.best)
    ]
    assert history["cv_score"].max() > 0.8


def test_contributions_match_brute_force_shapley_values(spark, frame):
    fitted = boosting.fit(
        spark.createDataFrame(frame),
        REGRESSION_INPUTS,
        "id",
        replace(FAST_SETTINGS, max_depth=5),
    )
    single_leaf_tree = [(-1, 0.0, -1, -1, 3.0, 1.0)]
    trees = [*(tree.tolist() for tree in fitted.trees), STUMP, single_leaf_tree]
    model = TreeEnsemble.from_nodes([*FEATURES, "fold"], 0.25, trees)
    rows = [
        *frame[list(model.features)].to_numpy()[:10],
        np.array([np.inf, -np.inf, 1, 0]),
    ]
    explainer = Explainer(model)
    for row, contributions in zip(
        rows, explainer.contributions(np.array(rows).T), strict=True
    ):
        assert contributions == pytest.approx(
            brute_force.shapley_values(model, row), abs=1e-12
        )
        assert contributions[-1] == 0
        assert explainer.base_value + contributions.sum() == pytest.approx(
            brute_force.margin(model, row)
        )
