"""Tests for feature scaling, k-means clustering, k selection and PCA."""

import math
import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortlab.errors import MissingValuesError
from cohortlab.models import kmeans, segments
from cohortlab.models.scaling import Scaler
from cohortlab.models.segments import Segmenter
from cohortlab.operators.features import SEGMENTS
from cohortlab.plans import modelling
from cohortlab.plans.preparation_sql import PEOPLE_FEATURES, STANDARDISE_FEATURES
from tests import brute_force
from tests.support import (
    copy_data_dir_with_overrides,
    make_person_record,
    collect_rows,
    run_sql_to_pandas,
    table,
)


@pytest.fixture(scope="module")
def scaled(small_data) -> pd.DataFrame:
    return (
        run_sql_to_pandas(STANDARDISE_FEATURES, small_data)
        .set_index("record_id")
        .sort_index()
    )


def test_best_initialisation_is_selected_by_final_inertia(spark):
    values = [0.0, 1.0, 10.0, 11.0, 20.0, 21.0]
    local_min_init = np.array([[0.0], [1.0], [15.5]])
    high_cost_init = np.array([[-9.0], [10.0], [31.0]])
    initial_costs = [
        brute_force.squared_distances(np.c_[values], init).min(axis=1).sum()
        for init in (local_min_init, high_cost_init)
    ]
    with kmeans.Points(
        table(spark, enumerate(values), "id int, x double"), "id"
    ) as points:
        assert (
            points.best([local_min_init])[3].inertia
            == initial_costs[0]
            < initial_costs[1]
        )
        assert points.best([local_min_init, high_cost_init])[3].centres == [
            [0.5],
            [10.5],
            [20.5],
        ]


def test_momentum_converges_in_half_the_iterations(spark, monkeypatch):
    samples = np.c_[np.arange(4000) / 4000]
    init = centres = samples[:6]
    optimal_inertia = len(samples) / 12 / len(init) ** 2
    baseline_iterations = 0
    while (sq_distances := (samples - centres.T) ** 2).min(
        axis=1
    ).sum() > 1.001 * optimal_inertia:
        centres = (
            pd.DataFrame(samples).groupby(sq_distances.argmin(axis=1)).mean().to_numpy()
        )
        baseline_iterations += 1
    monkeypatch.setattr(kmeans, "MAX_PASSES", baseline_iterations // 2)
    with kmeans.Points(
        table(spark, enumerate(samples[:, 0]), "id int, x double"), "id"
    ) as points:
        assert points.best([init])[6].inertia < 1.001 * optimal_inertia


def test_seeds_are_distinct_and_independent_of_partitioning(spark):
    df = spark.range(2000).selectExpr("id", "sin(id) as x", "cos(3 * id) as y")
    seeds = []
    for n_partitions in (9, 13):
        with kmeans.Points(df.repartition(n_partitions), "id") as points:
            seeds.append(np.array(points.seeds(3)))
    assert (
        np.array_equal(*seeds) and len(np.unique(seeds[0].reshape(-1, 2), axis=0)) > 25
    )


def test_candidate_pruning_does_not_change_seeds(spark, monkeypatch):
    df = spark.range(100_000).selectExpr("id", "tan(id) as x", "cos(3 * id) as y")
    with kmeans.Points(df, "id") as points:
        seeds = points.seeds(3)
        monkeypatch.setattr(
            kmeans, "_least_luck", lambda x, _: np.zeros(len(x), np.uint64)
        )
        assert np.array_equal(seeds, points.seeds(3))


def test_bounding_boxes_give_exact_sums_and_skip_most_point_comparisons(monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(100_000, 2))
    centres = rng.normal(size=(5, 2))
    block = kmeans._partition_into_boxes(
        pa.table([np.arange(len(points)), *points.T], ["draw", "x", "y"])
    )
    compared_counts = []
    original_tally = kmeans._tally_points
    monkeypatch.setattr(
        kmeans,
        "_tally_points",
        lambda x, centroids: compared_counts.append(x.shape[1])
        or original_tally(x, centroids),
    )
    nearest = brute_force.squared_distances(points, centres).argmin(axis=1)
    augmented = np.c_[points, np.ones(len(points)), (points**2).sum(axis=1)]
    expected = [
        augmented[nearest == centre].sum(axis=0) for centre in range(len(centres))
    ]
    assert np.allclose(
        kmeans._sum_by_nearest_centre(block, centres), expected, rtol=1e-10
    )
    assert sum(compared_counts) < len(points) / 4


def test_fit_rejects_missing_values_and_reports_count(spark):
    df = table(
        spark,
        [(1, 1.0, None), (2, math.nan, math.inf), (3, 0.0, 0.0)],
        "id int, x double, y double",
    )
    with pytest.raises(MissingValuesError, match="3 missing"):
        segments.fit(df, ["x", "y"], "id")


def test_constant_feature_scales_to_exactly_zero(spark):
    df = table(spark, [(0.1, float(i % 2)) for i in range(14)], "x double, y double")
    assert set(
        collect_rows(df.select(*Scaler.fit(df, ["x", "y"]).scaled()).select("z_x"))
    ) == {(0,)}


def test_ties_resolve_to_lowest_segment_id(spark):
    segmenter = Segmenter(Scaler(["x"], [10.0], [2.0]), [[1.0], [-1.0], [-1e-05]])
    assigned_df = segmenter.assign(table(spark, [(4.0,), (12.0,)], "x double"))
    assert sorted(collect_rows(assigned_df)) == [(4, 1, 4), (12, 0, 0)]
    tied_df = Segmenter(segmenter.scaler, segmenter.centres[:2]).assign(
        table(spark, [(10.0,)], "x double")
    )
    assert tied_df.first().segment == 0


def test_rare_points_get_separate_segments_in_skewed_data(spark):
    df = spark.range(50_000).selectExpr("id", "if(id < 3, id + 1, 0) as x")
    assert len(segments.fit(df, ["x"], "id", k=9).centres) == 4
    assert (
        segments.fit(df, ["x"], "id").assign(df).select("segment").distinct().count()
        == 4
    )


def test_two_outliers_in_large_dataset_are_clustered_and_scored(spark):
    df = spark.range(100_000).selectExpr(
        "id", "if(id < 2, 1e9 + id, sin(id)) as x", "cos(id) as y"
    )
    segmenter, search_df = segments.search_best_k(df, ["x", "y"], "id", counts=[2, 3])
    assert len(segmenter.centres) == 2
    assert search_df.where("chosen").first().inertia == pytest.approx(100_000, rel=1e-3)
    assert segmenter.quality(df, "id").first().silhouette > 0.99


def test_k_search_finds_well_separated_clusters(spark):
    df = spark.range(300).selectExpr(
        "id", "id % 3 * 20 + sin(id) as x", "id % 3 % 2 * 20 + cos(id) as y"
    )
    segmenter, search_df = segments.search_best_k(
        df, ["x", "y"], "id", counts=range(2, 6)
    )
    assert len(segmenter.centres) == 3
    assert sorted(collect_rows(search_df.select("k", "chosen"))) == [
        (2, False),
        (3, True),
        (4, False),
        (5, False),
    ]


def test_four_segment_fit_converges_with_low_inertia(spark, small_data, scaled):
    assignments = (
        modelling.segments_fit(spark, small_data)
        .toPandas()
        .set_index("record_id")
        .sort_index()
    )
    sq_distances = brute_force.squared_distances(
        scaled.to_numpy(), scaled.groupby(assignments["segment"]).mean()
    )
    assert set(assignments["segment"]) == {0, 1, 2, 3}
    assert (sq_distances.argmin(axis=1) == assignments["segment"]).mean() >= 0.99
    assert assignments["squared_distance"].sum() == pytest.approx(
        sq_distances.min(axis=1).sum(), rel=0.001
    )
    assert assignments["squared_distance"].sum() < 1.02 * brute_force.kmeans_inertia(
        scaled.to_numpy(), 4
    )

    features_df = modelling._prepare_segment_features(spark, small_data)
    segmenter = segments.fit(features_df, SEGMENTS.features, "record_id")
    profiles_df = segmenter.profiles(features_df).where("feature = 'age'")
    ages = run_sql_to_pandas(PEOPLE_FEATURES, small_data).set_index("record_id")["age"]
    expected = ages.groupby(assignments["segment"]).agg(["size", "mean", "median"])
    assert np.allclose(
        profiles_df.orderBy("segment").toPandas().iloc[:, 2:], expected, atol=1e-3
    )


def test_fitted_profiles_match_segments_selected_by_k_search(spark, small_data, scaled):
    best_fit = modelling.segment_count_search(spark, small_data).where("chosen").first()
    profiles_df = modelling.fitted_segment_profiles(spark, small_data)
    actual = profiles_df.toPandas().pivot(index="segment", columns="feature")
    assert list(actual.index) == list(range(best_fit.k))
    assert profiles_df.schema.simpleString() == (
        "struct<segment:int,feature:string,centre:double,"
        "n_people:bigint,mean_value:double,median_value:double>"
    )
    assert np.allclose(
        actual["centre"][list(SEGMENTS.features)], best_fit.centres, rtol=0, atol=1e-9
    )

    nearest = brute_force.squared_distances(scaled.to_numpy(), best_fit.centres).argmin(
        axis=1
    )
    unscaled = (
        modelling._prepare_segment_features(spark, small_data)
        .toPandas()
        .set_index("record_id")
    )
    by_segment = unscaled.sort_index().astype(float).groupby(nearest)
    aggregations = {"n_people": "count", "mean_value": "mean", "median_value": "median"}
    for column, agg_func in aggregations.items():
        assert np.allclose(
            actual[column][unscaled.columns],
            by_segment.agg(agg_func),
            rtol=0,
            atol=5.1e-4,
        )


@pytest.mark.parametrize(("n_distinct", "n_segments"), [(0, 0), (2, 0), (3, 2)])
def test_fitted_profiles_require_three_distinct_rows(
    spark, small_data, tmp_path, n_distinct, n_segments
):
    # Synthetic person records.
    people = [
        make_person_record(i, age=str(40 + i // 2)) for i in range(2 * n_distinct)
    ]
    data_dir = copy_data_dir_with_overrides(small_data, tmp_path, people=people)
    profiles_df = modelling.fitted_segment_profiles(spark, data_dir)
    assert profiles_df.count() == n_segments * len(SEGMENTS.features)


def test_k_search_inertia_and_silhouette_match_brute_force(spark, small_data, scaled):
    results = modelling.segment_count_search(spark, small_data).collect()
    points = scaled.to_numpy()
    assert sorted(row.k for row in results) == list(range(2, 11))
    assert [row for row in results if row.chosen] == [
        max(results, key=lambda row: row.silhouette)
    ]
    for row in results:
        sq_distances = brute_force.squared_distances(points, row.centres)
        assert row.inertia == pytest.approx(sq_distances.min(axis=1).sum(), rel=1e-9)
        assert row.inertia < 1.03 * brute_force.kmeans_inertia(points, row.k)
        assert row.silhouette == pytest.approx(
            brute_force.silhouette(points, sq_distances.argmin(axis=1))
        )


def test_principal_components_and_scatter_match_svd(spark, small_data, scaled):
    _, singular_values, axes = np.linalg.svd(scaled.to_numpy(), full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    for row in modelling.principal_components(spark, small_data).collect():
        assert row.loading == pytest.approx(
            axes[row.component - 1, scaled.columns.get_loc(f"z_{row.feature}")]
        )
        assert row.explained_ratio == pytest.approx(
            singular_values[row.component - 1] ** 2 / (singular_values**2).sum()
        )
    scatter = (
        modelling.segment_scatter(spark, small_data).toPandas().sort_values("record_id")
    )
    assert np.allclose(scatter[["pc1", "pc2"]], scaled.to_numpy() @ axes.T)


def test_bounding_box_is_scanned_at_most_once_across_initialisations(monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.integers(-20, 20, (30_000, 3)) / 4
    candidates = [points[rng.integers(len(points), size=k)] for k in [1, 2, 3, 4] * 10]
    block = kmeans._partition_into_boxes(
        pa.table([np.arange(len(points)), *points.T], ["draw", *"xyz"])
    )
    scanned_counts = []
    original_lifted = kmeans._lifted
    monkeypatch.setattr(
        kmeans,
        "_lifted",
        lambda x: scanned_counts.append(x.shape[1]) or original_lifted(x),
    )
    augmented = np.c_[points, np.ones(len(points)), (points**2).sum(axis=1)]
    expected = []
    for centres in candidates:
        nearest = brute_force.squared_distances(points, centres).argmin(axis=1)
        expected += [
            augmented[nearest == centre].sum(axis=0) for centre in range(len(centres))
        ]
    assert np.array_equal(kmeans._sum_by_nearest_centre(block, *candidates), expected)
    assert sum(scanned_counts) <= len(points)


def test_low_cardinality_features_are_compressed_losslessly():
    rng = np.random.default_rng(0)
    features = np.vstack(
        [rng.integers(50, size=(6, 20_000)) / 7, rng.normal(size=20_000)]
    )
    block = kmeans._partition_into_boxes(
        pa.table([np.arange(features.shape[1]), *features], ["draw", *"abcdefg"])
    )
    assert len(pickle.dumps(block)) < features.nbytes / 2
    assert np.array_equal(kmeans._axes(block), features[:, block["draws"]])
