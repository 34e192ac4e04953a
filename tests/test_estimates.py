"""Tests that sketch-based queries match exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators import evaluation
from cohortlab.plans import assessment, assessment_sql, exploration, loading
from cohortlab.plans.inputs_sql import CLEAN_CTE
from cohortlab.plans.preparation_sql import PEOPLE_FEATURES
from tests.support import run_sql_to_pandas, table


@pytest.fixture(scope="module")
def people(medium_data) -> pd.DataFrame:
    return run_sql_to_pandas(PEOPLE_FEATURES, medium_data)


def assert_rank_within_tolerance(values: pd.Series, estimate: float, quantile: float):
    tolerance = 0.0002 * len(values) + 1
    assert (values < estimate).sum() <= quantile * len(values) + tolerance
    assert (values <= estimate).sum() >= quantile * len(values) - tolerance


def test_approx_percentiles_are_within_tolerance(spark, medium_data, people):
    rows = exploration.describe_approx(spark, medium_data).collect()
    assert len(rows) == 21
    for row in rows:
        values = people[row.column_name].dropna()
        assert row.n_values == len(values)
        assert_rank_within_tolerance(values, row.estimate, row.pct / 100)


def test_approx_median_ages_are_within_tolerance(spark, medium_data):
    ages_by_category = run_sql_to_pandas(
        f"WITH {CLEAN_CTE} SELECT category, age FROM filled", medium_data
    ).groupby("category")
    rows = loading.median_ages_approx(spark, medium_data).collect()
    assert len(rows) == ages_by_category.ngroups
    for row in rows:
        ages = ages_by_category.get_group(row.category)["age"]
        known_ages = ages.dropna()
        assert (row.n_known, row.n_missing) == (
            len(known_ages),
            len(ages) - len(known_ages),
        )
        if known_ages.empty:
            assert row.median_age is None
        else:
            assert (
                max(
                    (known_ages < row.median_age).mean(),
                    (known_ages > row.median_age).mean(),
                )
                <= 0.501
            )


def test_approx_distinct_counts_are_within_tolerance(spark, medium_data):
    raw_pdf = pd.read_parquet(f"{medium_data}/people.parquet")
    rows = loading.distinct_counts_approx(spark, medium_data).collect()
    assert [row.column_name for row in rows] == list(raw_pdf.columns)
    for row in rows:
        assert row.n_present == raw_pdf[row.column_name].count()
        assert row.distinct_estimate == pytest.approx(
            raw_pdf[row.column_name].nunique(), rel=0.03
        )


def test_approx_roc_auc_is_within_tolerance(spark, medium_data):
    exact_pdf = run_sql_to_pandas(assessment_sql.CLASSIFIER_METRICS, medium_data)
    joined_pdf = exact_pdf.merge(
        assessment.roc_auc_approx(spark, medium_data).toPandas(),
        on=["candidate", "split_name"],
    )
    assert len(joined_pdf) == len(exact_pdf)
    assert (
        joined_pdf["n_positive"] + joined_pdf["n_negative"] == joined_pdf["n_rows"]
    ).all()
    assert list(joined_pdf["roc_auc_y"]) == pytest.approx(
        list(joined_pdf["roc_auc_x"]), abs=0.003, nan_ok=True
    )


def test_approx_roc_auc_distinguishes_nearly_equal_scores(spark):
    rows = [("g", int(i >= 500), 0.5 + i * 1e-13) for i in range(1000)]
    scores_df = table(spark, rows, "g string, y int, p double")
    assert evaluation.approx_roc_auc(scores_df, "y", "p", ["g"]).first().roc_auc == 1
