"""Tests for histograms, kernel density estimates and box plot statistics."""

import numpy as np
import pytest

from cohortlab.operators import charts
from cohortlab.operators.distribution import Distribution
from cohortlab.plans import exploration, preparation_sql
from tests.support import assert_same_rows, collect_rows, run_sql_to_pandas, table


def build_distribution(spark, **groups) -> Distribution:
    rows = [(name, float(x)) for name, values in groups.items() for x in values]
    return Distribution.of(table(spark, rows, "g string, x double"), "x", ["g"])


def assert_matches_exact_density(curve, values, n_points, margin):
    values = np.asarray(values, float)
    curve = curve.sort_values("grid_point")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(
        values.min() - margin * bandwidth, values.max() + margin * bandwidth, n_points
    )
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    expected = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
    assert curve["x"].to_numpy() == pytest.approx(grid)
    assert curve["bandwidth"].to_numpy() == pytest.approx(bandwidth)
    assert curve["density"].min() >= 0
    assert np.abs(curve["density"] - expected).max() < 0.003 * expected.max()


def test_max_value_falls_in_last_bin(spark, either_size):
    result_df = charts.histogram(
        build_distribution(spark, spread=[0, 0.9, 3], constant=[5, 5]), bins=3
    )
    expected = [("spread", b, b, b + 1, n) for b, n in enumerate([2, 0, 1])]
    expected += [("constant", b, 5, 5, n) for b, n in enumerate([2, 0, 0])]
    assert_same_rows(collect_rows(result_df), expected)


def test_whiskers_include_values_on_iqr_fences(spark):
    result_df = charts.box_plot_stats(
        build_distribution(spark, g=[-9, -4, 2, 3, 4, 5, 6, 12, 12.5])
    )
    assert collect_rows(result_df) == [("g", 9, 2.0, 4.0, 6.0, -4.0, 12.0, 1, 1)]


def test_density_is_accurate_when_grid_spacing_far_exceeds_bandwidth(
    spark, either_size
):
    spike = [0, 1e6, *np.random.default_rng(0).normal(7500, 200, 20_000)]
    curves = charts.density(
        build_distribution(spark, spike=spike, pair=[1, 2], flat=[3, 3]), 60
    ).toPandas()
    assert set(curves["g"]) == {"spike", "pair"}
    assert_matches_exact_density(curves[curves["g"] == "spike"], spike, 60, margin=0)
    assert_matches_exact_density(curves[curves["g"] == "pair"], [1, 2], 60, margin=0)


def test_worth_and_age_densities_match_exact_kde(spark, small_data):
    people = run_sql_to_pandas(preparation_sql.PEOPLE_FEATURES, small_data)
    worth_curves = exploration.worth_density(spark, small_data).toPandas()
    for measure in ("final_worth", "log_worth"):
        assert_matches_exact_density(
            worth_curves[worth_curves["measure"] == measure],
            people[measure].dropna(),
            200,
            0,
        )
    age_curves = exploration.age_density_by_origin(spark, small_data).toPandas()
    for origin, group in people.groupby("self_made"):
        assert_matches_exact_density(
            age_curves[age_curves["self_made"] == origin], group["age"], 100, margin=2
        )
