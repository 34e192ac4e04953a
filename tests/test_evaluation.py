"""Tests for classification, regression and clustering metrics against reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import cluster_quality, evaluation
from cohortlab.plans import assessment
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, table


def create_points_df(spark, points, labels):
    rows = [
        (i, list(map(float, point)), int(label))
        for i, (point, label) in enumerate(zip(points, labels, strict=True))
    ]
    return table(spark, rows, "id int, point array<double>, label int")


def test_roc_auc_gives_half_credit_for_ties(spark, either_size):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=200)
    scores = (labels * 0.2 + rng.random(200) * 0.8).round(1)
    df = table(
        spark, zip(labels.tolist(), scores.tolist(), strict=True), "y int, p double"
    )
    metrics = evaluation.classifier_metrics(df, "y", F.col("p"), []).first()
    assert metrics.roc_auc == pytest.approx(brute_force.roc_auc(labels, scores))
    assert metrics.accuracy == pytest.approx(((scores > 0.5) == labels).mean())


def test_single_class_gives_null_roc_auc_and_zero_division_gives_zero(spark):
    df = table(spark, [(0, 0.5), (0, 0.1)], "y int, p double")
    metrics_df = evaluation.classifier_metrics(df, "y", F.col("p"), [])
    assert metrics_df.first()[:6] == (2, None, 1, 0, 0, 0)
    expected = [
        ("no", 1, 1, 1, 2),
        ("yes", 0, 0, 0, 0),
        ("accuracy", None, None, 1, 2),
        ("macro avg", 0.5, 0.5, 0.5, 2),
        ("weighted avg", 1, 1, 1, 2),
    ]
    assert_same_rows(
        collect_rows(evaluation.class_report(metrics_df, [], ("no", "yes"))), expected
    )


def test_r2_edge_cases(spark):
    cases = {
        "single": ([(1, 2)], None),
        "constant and right": ([(0.1, 0.1)] * 5, 1),
        "constant and wrong": ([(0.1, 0.1), (0.1, 0.2), (0.1, 0.1)], 0),
        "worse than the mean": ([(1, 3), (3, 1)], -3),
    }
    rows = [
        (name, float(y), float(p))
        for name, (pairs, _) in cases.items()
        for y, p in pairs
    ]
    metrics_df = evaluation.regressor_metrics(
        table(spark, rows, "g string, y double, p double"), "y", "p", ["g"]
    )
    assert dict(collect_rows(metrics_df.select("g", "r2"))) == {
        name: r2 for name, (_, r2) in cases.items()
    }


def test_cluster_metrics_across_blocks_with_duplicates_and_singleton_cluster(
    spark, monkeypatch, either_size
):
    monkeypatch.setattr(cluster_quality, "_BLOCK_BYTES", 600)
    rng = np.random.default_rng(0)
    labels = np.array([*rng.integers(9, size=30), *[0] * 20, 1, 77])
    points = np.vstack(
        [
            rng.normal(size=(30, 3)) + labels[:30, None],
            np.full((21, 3), 0.1),
            [[9, 9, 0]],
        ]
    )
    points_df = create_points_df(spark, points + 1000, labels)
    n_clusters = len(set(labels))
    expected = (52, n_clusters, brute_force.silhouette(points, labels))
    assert cluster_quality.silhouette(points_df).first() == pytest.approx(expected)
    expected = (52, n_clusters, brute_force.davies_bouldin(points, labels))
    assert cluster_quality.davies_bouldin(points_df).first() == pytest.approx(expected)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], (0, 0, None)), ([4, 4, 4], (3, 1, None)), ([0, 0, 1, 1], (4, 2, 0))],
)
def test_cluster_metrics_on_identical_points(spark, labels, expected):
    points_df = create_points_df(spark, [[0.1, 0.7]] * len(labels), labels)
    assert cluster_quality.silhouette(points_df).first() == expected
    assert cluster_quality.davies_bouldin(points_df).first() == expected


def test_sampled_silhouette_accounts_for_small_overlapping_cluster(spark):
    rng = np.random.default_rng(0)
    labels = np.repeat([0, 1, 2], [1500, 1500, 2])
    points = rng.normal(size=(len(labels), 2)) + 20 * (labels[:, None] == 1)
    metrics = cluster_quality.sampled_quality(
        create_points_df(spark, points, labels), sample=500
    ).first()
    assert metrics.silhouette == pytest.approx(
        brute_force.silhouette(points, labels), abs=0.03
    )


def test_filter_valid_points_keeps_finite_labelled_points_of_most_common_dimension(
    spark,
):
    points = [
        [1, 2],
        [3, 4],
        [1, 2, 3],
        [4, 5, 6],
        None,
        [],
        [],
        [],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
    ]
    rows = [(i, point, 0) for i, point in enumerate(points)] + [(99, [7, 8, 9], None)]
    valid_df = cluster_quality.filter_valid_points(
        table(spark, rows, "i int, p array<float>, c int"), "i", "p", "c"
    )
    assert {row.id for row in valid_df.collect()} == {0, 1}


def test_embedding_cluster_metrics_match_reference(spark, small_data):
    embeddings = pd.read_parquet(f"{small_data}/embeddings.parquet")
    points = np.stack(embeddings["embedding"]).astype(float)
    labels = embeddings["label"].to_numpy()
    actual = assessment.silhouette_full(spark, small_data).first().silhouette
    assert actual == pytest.approx(brute_force.silhouette(points, labels), rel=1e-9)
    actual = assessment.davies_bouldin_index(spark, small_data).first().davies_bouldin
    assert actual == pytest.approx(brute_force.davies_bouldin(points, labels), rel=1e-9)
