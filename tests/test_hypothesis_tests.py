"""Check hypothesis tests against textbook formulas, using closed-form or integrated p-values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.functions.tails import (
    chi_squared_p_value,
    f_p_value,
    t_two_sided_p_value,
)
from cohortlab.operators import hypothesis, summaries
from cohortlab.operators.distribution import Distribution
from tests.support import collect_rows, table


def integrated_f_tail(statistic, d1, d2) -> float:
    a, b = d1 / 2, d2 / 2
    angle = np.linspace(math.atan(math.sqrt(d1 * statistic / d2)), math.pi / 2, 400_001)
    integrand = 2 * np.sin(angle) ** (d1 - 1) * np.cos(angle) ** (d2 - 1)
    integral = ((integrand[1:] + integrand[:-1]) / 2 * np.diff(angle)).sum()
    return integral * math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b))


def reference_one_way_anova(groups) -> tuple[float, float]:
    all_values = np.concatenate(groups)
    dofs = len(groups) - 1, len(all_values) - len(groups)
    ms_between = (
        sum(len(x) * (np.mean(x) - all_values.mean()) ** 2 for x in groups) / dofs[0]
    )
    ms_within = sum(len(x) * np.var(x) for x in groups) / dofs[1]
    return ms_between / ms_within, integrated_f_tail(ms_between / ms_within, *dofs)


def reference_t_test(group1, group0) -> tuple:
    mean_variances = [np.var(x, ddof=1) / len(x) for x in (group1, group0)]
    if (
        reference_one_way_anova([np.abs(x - np.median(x)) for x in (group1, group0)])[1]
        > 0.05
    ):
        method = "pooled"
        dof = len(group1) + len(group0) - 2
        pooled_variance = sum(len(x) * np.var(x) for x in (group1, group0)) / dof
        squared_se = pooled_variance * (1 / len(group1) + 1 / len(group0))
    else:
        method, squared_se = "welch", sum(mean_variances)
        dof = squared_se**2 / (
            mean_variances[0] ** 2 / (len(group1) - 1)
            + mean_variances[1] ** 2 / (len(group0) - 1)
        )
    t = (np.mean(group1) - np.mean(group0)) / math.sqrt(squared_se)
    return method, t, dof, integrated_f_tail(t * t, 1, dof)


def build_two_samples(spark, group1, group0):
    rows = [(1, float(x)) for x in group1] + [(0, float(x)) for x in group0]
    return hypothesis.two_sample_moments(
        Distribution.of(table(spark, rows, "y int, x double"), "x", ["y"])
    )


def chi_squared(spark, counts: dict):
    rows = [
        (g, y)
        for g, sizes in counts.items()
        for y, n in enumerate(sizes)
        for _ in range(n)
    ]
    crosstab = summaries.origin_crosstab(
        table(spark, rows, "g string, y int"), "g", "y"
    )
    return hypothesis.chi_squared(crosstab).first()


def test_p_values_match_closed_forms(spark):
    cases = [
        (chi_squared_p_value(F.lit(3.0), F.lit(1)), math.erfc(math.sqrt(1.5))),
        (chi_squared_p_value(F.lit(1200.0), F.lit(2)), math.exp(-600)),
        (chi_squared_p_value(F.lit(1400.0), F.lit(2)), 0),
        (t_two_sided_p_value(F.lit(-1.0), F.lit(1)), 0.5),
        (t_two_sided_p_value(F.lit(0.0), F.lit(7.5)), 1),
        (t_two_sided_p_value(F.lit(2.0), F.lit(1e8)), math.erfc(math.sqrt(2))),
        (t_two_sided_p_value(F.lit(2.0), F.lit(1e13)), math.erfc(math.sqrt(2))),
        (f_p_value(F.lit(30.0), F.lit(2), F.lit(500)), (1 + 60 / 500) ** -250),
    ]
    actual = spark.range(1).select(*[expr for expr, _ in cases]).first()
    assert list(actual) == pytest.approx([p for _, p in cases], rel=1e-6, abs=0)


@pytest.mark.parametrize(("spread", "method"), [(1, "pooled"), (6, "welch")])
def test_t_test_selects_pooled_or_welch_by_variance_equality(spark, spread, method):
    rng = np.random.default_rng(1)
    group1 = rng.normal(1e6 + 1, spread, 40)
    group0 = rng.normal(1e6, 1, 25)
    actual = hypothesis.t_test(build_two_samples(spark, group1, group0)).first()
    assert actual.method == method
    assert actual[2:6] == pytest.approx(reference_t_test(group1, group0))


@pytest.mark.parametrize(
    ("ones", "zeros"), [([], []), ([1, 2, 4], [3]), ([0.1] * 3, [0.7] * 3)]
)
def test_undefined_statistics_are_null(spark, ones, zeros):
    moments = build_two_samples(spark, ones, zeros)
    assert collect_rows(hypothesis.levene(moments)) == [
        (len(ones), len(zeros), None, None, None)
    ]
    assert hypothesis.t_test(moments).first()[2:] == ("welch", None, None, None, None)


def test_anova_requires_two_groups_and_within_group_variance(spark):
    for rows in (
        [("a", 1.0), ("a", 2.0), (None, 3.0)],
        [("a", 0.1)] * 5 + [("b", 0.3)] * 4,
    ):
        actual = hypothesis.anova(
            table(spark, rows, "g string, x double"), "x", "g"
        ).first()
        assert actual[2:] == (None, None, None)


def test_yates_correction_applies_only_to_2x2_tables(spark):
    corrected = 65 * (abs(10 * 5 - 20 * 30) - 65 / 2) ** 2 / (30 * 35 * 40 * 25)
    actual = chi_squared(spark, {"F": (10, 20), "M": (30, 5), None: (4, 4)})
    assert actual == pytest.approx(
        (65, 1, corrected, math.erfc(math.sqrt(corrected / 2)), True)
    )
    actual = chi_squared(spark, {"F": (4, 0), "M": (0, 4), "m": (2, 2)})
    assert actual == pytest.approx((12, 2, 8, math.exp(-4), True))
    assert chi_squared(spark, {"F": (5, 5), "M": (5, 6)}).statistic == 0


@pytest.mark.parametrize("counts", [{}, {"F": (3, 4)}, {"F": (3, 0), "M": (4, 0)}])
def test_chi_squared_with_zero_degrees_of_freedom_is_not_significant(spark, counts):
    assert chi_squared(spark, counts)[1:] == (0, 0, 1, False)
