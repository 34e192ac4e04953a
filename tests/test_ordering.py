"""Tests for running totals, skew-resistant joins, sampling and exact order statistics."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import distribution as stats
from cohortlab.operators.combining import join_lookup
from cohortlab.operators.distribution import Distribution
from cohortlab.operators.ordering import running_totals, top_k
from cohortlab.operators.sampling import weighted_sample
from cohortlab.workspace import measure, setting
from tests.support import assert_same_rows, physical_plan, collect_rows, table


@pytest.fixture
def every_task_kept(spark):
    """Disable AQE and automatic broadcast joins so that partition skew is observable."""
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


def max_partition_fraction(df) -> float:
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_totals_with_skewed_and_null_keys(spark, either_size):
    rows = [
        (["hot", "hot", "hot", None, f"rare {i % 7}"][i % 5], i, i % 11)
        for i in range(300)
    ]
    expected = [
        (
            key,
            i,
            x,
            sum(y for other_key, j, y in rows if other_key == key and j < i),
            sum(y for other_key, _, y in rows if other_key == key),
        )
        for key, i, x in rows
    ]
    result_df = running_totals(
        measure(table(spark, rows, "g string, i int, x int")), ["g"], ["i"], ["x"]
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_running_totals_split_large_group_across_partitions(spark, every_task_kept):
    with setting(spark, "spark.cohortlab.taskRows", "1000"):
        ranked_df = running_totals(
            measure(spark.range(8000).withColumn("n", F.lit(1))), [], ["id"], ["n"]
        )
        assert max_partition_fraction(ranked_df.where("n_before = id")) < 0.2


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_lookup_is_null_safe_and_preserves_input_columns(spark, either_size, how):
    rows = [(i, ["hot", "hot", None, "unlisted"][i % 4]) for i in range(40)]
    lookup = {"hot": 1, None: 2, "unused": 3}
    sized_lookup = measure(table(spark, lookup.items(), "key string, code int"))
    result_df = join_lookup(
        table(spark, rows, "id int, key string"), sized_lookup, ["key"], "id", how
    )
    expected = [
        (i, key, lookup.get(key)) for i, key in rows if how == "left" or key in lookup
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_large_lookup_is_salted_and_not_broadcast(spark, at_scale, every_task_kept):
    skewed_df = spark.range(8000).withColumn("key", F.col("id") * 0)
    joined_df = join_lookup(
        skewed_df,
        measure(spark.range(5).selectExpr("id as key", "id as code")),
        ["key"],
        "id",
    )
    assert "Broadcast" not in physical_plan(joined_df)
    assert max_partition_fraction(joined_df.where("code = 0")) < 0.3


def test_top_k_breaks_ties_by_secondary_sort_key(spark):
    df = table(spark, [("b", 2), ("c", 2), ("a", 2), ("d", 3)], "name string, n int")
    assert collect_rows(top_k(df, 3, F.desc("n"), "name")) == [
        ("d", 3, 1),
        ("a", 2, 2),
        ("b", 2, 3),
    ]


def test_weighted_sample_is_deterministic_per_seed_and_weights_estimate_row_count(
    spark,
):
    def sample_weights(num_partitions, seed):
        rate = F.when(F.col("id") < 10, 5.0).otherwise(0.25)
        return dict(
            collect_rows(
                weighted_sample(
                    spark.range(0, 5000, 1, num_partitions), "id", rate, seed, "x"
                )
            )
        )

    weights = sample_weights(1, 1)
    assert weights == sample_weights(7, 1) != sample_weights(7, 2)
    assert [weights[i] for i in range(10)] == [1] * 10
    assert sum(weights.values()) == pytest.approx(5000, rel=0.1)


def test_order_statistics_match_pandas(spark, either_size):
    rng = np.random.default_rng(0)
    groups = {
        "ties": rng.integers(-3, 9, 401).tolist(),
        "tail": rng.pareto(1.2, 250).tolist(),
        "known": [1, 2, 4, 10],
        "constant": [0.1] * 7,
        "pair": [3, 8],
        "alone": [5],
    }
    rows = [(name, x) for name, values in groups.items() for x in [*values, None]]
    result_df = Distribution.of(
        table(spark, rows, "g string, x double"), "x", ["g"]
    ).summarise(
        count=stats.count(),
        mean=stats.mean(),
        median=stats.median(),
        std=stats.std_dev(),
        skew=stats.skewness(),
        **{f"p{percent}": stats.quantile(percent) for percent in (0, 5, 90, 99, 100)},
    )
    expected = []
    for name, values in groups.items():
        series = pd.Series(values, dtype=float)
        expected_stats = [
            len(series),
            series.mean(),
            series.median(),
            series.std(),
            series.skew(),
            *series.quantile([0, 0.05, 0.9, 0.99, 1]),
        ]
        expected.append(
            (
                name,
                *[None if np.isnan(stat) else float(stat) for stat in expected_stats],
            )
        )
    assert_same_rows(collect_rows(result_df), expected)
