"""Tests that boosting on pre-aggregated cells matches row-level boosting at lower cost."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from cohortlab.models import boosting, cells
from cohortlab.models.settings import EARLY_STOPPING_ROUNDS, BoostingParams
from cohortlab.models.trees import LEAF, NODE_DTYPE
from cohortlab.operators.features import ModelInputs

FEATURES = ("a", "b", "c")


def create_training_df(spark, n_rows: int) -> DataFrame:
    df = spark.range(n_rows).selectExpr("id", "sin(id) a", "id % 97 * 1D b", "id % 3 c")
    amount_expr = "2 + a * c + b / 50 + cos(7 * id)"
    return df.selectExpr(
        "*",
        f"{amount_expr} amount",
        f"int({amount_expr} > 3) flag",
        "'train' split_name",
    )


@pytest.mark.parametrize("target", ["flag", "amount"])
def test_cell_boosting_matches_row_level_mllib_gbt(spark, target):
    df = create_training_df(spark, 30_000)
    is_binary = target == "flag"
    inputs = ModelInputs(target, FEATURES, target, is_binary=is_binary)
    ensemble = boosting.fit(df, inputs, "id", BoostingParams(n_trees=12))

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    assembled_df = assembler.transform(
        df.repartition(2, "id").sortWithinPartitions("id")
    )
    estimator = (GBTClassifier if is_binary else GBTRegressor)(
        labelCol=target,
        maxIter=12,
        maxDepth=3,
        maxBins=64,
        minInstancesPerNode=10,
        seed=42,
    )
    scored_pdf = estimator.fit(assembled_df).transform(assembled_df).toPandas()
    expected = (
        [2 * x[1] for x in scored_pdf["rawPrediction"]]
        if is_binary
        else scored_pdf["prediction"]
    )
    margins = ensemble.margins(scored_pdf[list(FEATURES)].to_numpy().T)
    assert np.allclose(margins, expected, rtol=0, atol=1e-8)


def test_cell_count_does_not_grow_with_row_count(spark):
    for n_rows in (2_000, 20_000):
        df = create_training_df(spark, n_rows).selectExpr("a", "c", "1D as _target")
        blocks = cells.build_cell_blocks(
            df, ["a", "c"], [np.array([0.0]), np.array([0.5, 1.5])]
        ).collect()
        assert sum(len(block["n_rows"]) for block in blocks) == 6
        assert sum(block["n_rows"].sum() for block in blocks) == n_rows
        assert sum(block["target_sum"].sum() for block in blocks) == n_rows


def test_early_stopping_limits_spark_job_count(spark):
    df = spark.range(400).selectExpr(
        "id",
        "id % 2 as a",
        "int((id % 2 = 0) = (id < 300)) as flag",
        "if(id < 300, 'train', 'val') as split_name",
    )
    sc = spark.sparkContext
    params = BoostingParams(n_trees=10 * EARLY_STOPPING_ROUNDS, max_depth=1)
    sc.setLocalProperty("spark.jobGroup.id", "patience")
    try:
        ensemble = boosting.fit(
            df, ModelInputs("m", ("a",), "flag", is_binary=True), "id", params
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(ensemble.trees) == 1
    assert (
        len(sc.statusTracker().getJobIdsForGroup("patience"))
        < 4 * EARLY_STOPPING_ROUNDS
    )


@pytest.mark.parametrize(
    ("target", "size"), [(1.0, 2), (0.0625, 8), (-1.0, 8), (2.0**40, 8)]
)
def test_counts_are_downcast_and_other_sums_keep_full_precision(spark, target, size):
    df = spark.range(900).selectExpr("id % 3 * 1D as c", f"{target}D as _target")
    blocks = cells.build_cell_blocks(df, ["c"], [np.array([0.5, 1.5])]).collect()
    assert {
        (block["n_rows"].itemsize, block["target_sum"].itemsize) for block in blocks
    } == {(2, size)}
    assert [total for block in blocks for total in block["target_sum"]] == [
        300 * target
    ] * 3


@pytest.mark.parametrize(("n_cells", "n_counts"), [(500, 3), (40_000, 2)])
def test_large_block_uses_one_bincount_per_feature_pair(monkeypatch, n_cells, n_counts):
    rng = np.random.default_rng(0)
    bins = rng.integers(cells.BINS, size=(3, n_cells), dtype=np.uint8)
    weights = rng.integers(-9, 9, n_cells) / 4
    ones = np.ones(n_cells)
    stump = np.array(
        [(0, 20, 1, 2, 0, 0), *[(LEAF, 0, LEAF, LEAF, 0, 0)] * 2], NODE_DTYPE
    )
    leaf_masks = bins[0] >= 20, bins[0] < 20
    expected = [
        [[np.bincount(x[mask], weights[mask], cells.BINS) for x in bins]]
        for mask in leaf_masks
    ]
    calls, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(args) or original_bincount(*args)
    )
    block = cells.Cells(cells.BINS, bins, ones, weights, None, ones)
    assert np.array_equal(block.histograms(stump, [2, 1], [weights]), expected)
    assert len(calls) == n_counts
