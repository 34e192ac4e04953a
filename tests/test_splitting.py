"""Tests for train/validation/test splits, cross-validation folds and categorical encoding."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import splitting
from cohortlab.operators.encoding import Encoder
from cohortlab.operators.features import CATEGORICAL_FIELDS
from cohortlab.plans import preparation
from tests.support import collect_rows, table


def create_labelled_df(spark, zeros, ones, partitions=3):
    df = spark.range(0, zeros + ones, 1, partitions)
    return df.withColumn("y", (F.col("id") >= zeros).cast("int"))


def sizes(df, *columns) -> Counter:
    return Counter(collect_rows(df.select(*columns)))


@pytest.mark.parametrize(
    ("zeros", "ones", "expected"),
    [
        (0, 0, {}),
        (0, 1, {("test", 1): 1}),
        (1, 1, {("test", 1): 1, ("val", 0): 1}),
        (20, 0, {("train", 0): 14, ("val", 0): 3, ("test", 0): 3}),
        (
            10,
            10,
            {
                ("train", 0): 7,
                ("train", 1): 7,
                ("val", 0): 2,
                ("val", 1): 1,
                ("test", 0): 1,
                ("test", 1): 2,
            },
        ),
    ],
)
def test_stratified_split_sizes_on_small_inputs(spark, zeros, ones, expected):
    split_df = splitting.stratified_split(
        create_labelled_df(spark, zeros, ones), "id", "y"
    )
    assert sizes(split_df, "split_name", "y") == expected


def test_split_sizes_are_exact_when_many_rows_share_a_bucket(spark, either_size):
    split_df = splitting.stratified_split(
        create_labelled_df(spark, 30_000, 70_000), "id", "y", 0.1, 0.2
    )
    split_ratios = {"train": 7, "val": 1, "test": 2}
    expected = {
        (name, y): tenths * n
        for name, tenths in split_ratios.items()
        for y, n in [(0, 3000), (1, 7000)]
    }
    assert sizes(split_df, "split_name", "y") == expected


def test_unstratified_split_and_fold_sizes(spark):
    split_df = splitting.plain_split(spark.range(23), "id")
    assert sizes(split_df, "split_name") == {("train",): 16, ("val",): 3, ("test",): 4}
    folds_df = splitting.with_folds(spark.range(23), "id")
    assert sizes(folds_df, "fold") == {(0,): 5, (1,): 5, (2,): 5, (3,): 4, (4,): 4}


@pytest.mark.parametrize(("zeros", "ones"), [(13, 24), (2, 2), (0, 7)])
def test_stratified_folds_are_balanced_within_and_across_classes(spark, zeros, ones):
    counts = sizes(
        splitting.with_folds(create_labelled_df(spark, zeros, ones), "id", "y"),
        "y",
        "fold",
    )
    count_matrix = np.array([[counts[y, fold] for fold in range(5)] for y in (0, 1)])
    assert count_matrix.sum(axis=1).tolist() == [zeros, ones]
    assert (
        max(np.ptp(count_matrix, axis=1)) <= 1 and np.ptp(count_matrix.sum(axis=0)) <= 1
    )


def test_split_depends_on_seed_not_partitioning_or_row_order(spark):
    def get_test_ids(df, seed=42):
        split_df = splitting.stratified_split(df, "id", "y", seed=seed)
        return {
            x
            for (x,) in collect_rows(split_df.where("split_name = 'test'").select("id"))
        }

    baseline_ids = get_test_ids(create_labelled_df(spark, 1000, 1000, partitions=1))
    assert baseline_ids == get_test_ids(
        create_labelled_df(spark, 1000, 1000).orderBy(F.desc("id")).repartition(7)
    )
    assert (
        len(baseline_ids & get_test_ids(create_labelled_df(spark, 1000, 1000), seed=7))
        < 80
    )
    assert all(15 < n < 45 for n in np.bincount([x // 200 for x in baseline_ids]))


def test_rejects_invalid_split_fractions_and_fold_count(spark):
    with pytest.raises(ValueError, match="shares"):
        splitting.plain_split(spark.range(5), "id", 0.5, 0.5)
    with pytest.raises(ValueError, match="two folds"):
        splitting.with_folds(spark.range(5), "id", folds=1)


def test_encoder_orders_by_code_point_and_maps_unseen_values_to_minus_one(
    spark, either_size
):
    sorted_values = [
        "",
        "B",
        "Z",
        "a",
        "nan",
        "é",
        "\N{FULLWIDTH TILDE}",
        "\N{MONEY BAG}",
    ]
    train_df = table(
        spark,
        enumerate([*reversed(sorted_values), None, "a"]),
        "id int, country string",
    )
    input_df = table(
        spark, enumerate([*sorted_values, None, "b"]), "id int, country string"
    )
    encoded_df = Encoder.fit(train_df).transform(input_df, "id")
    assert encoded_df.columns == ["id", "country", "country_enc"]
    expected = {value: code for code, value in enumerate(sorted_values)} | {
        None: 4,
        "b": -1,
    }
    assert dict(collect_rows(encoded_df.drop("id"))) == expected


def test_encoder_is_fitted_on_training_rows_only(spark, small_data):
    encoded = preparation.train_only_encode(spark, small_data).toPandas()
    split_df = preparation.stratified_split(spark, small_data).select(
        "record_id", "split_name"
    )
    assert dict(collect_rows(split_df)) == dict(
        zip(encoded["record_id"], encoded["split_name"], strict=True)
    )
    for field in CATEGORICAL_FIELDS:
        values = encoded[field].fillna("nan")
        vocabulary = sorted(set(values[encoded["split_name"] == "train"]))
        assert list(encoded[f"{field}_enc"]) == [
            vocabulary.index(x) if x in vocabulary else -1 for x in values
        ]
    assert (encoded["country_enc"] == -1).any()


def test_fold_assignment_is_independent_of_split(spark, small_data):
    split_df = preparation.plain_split(spark, small_data)
    for assign_folds in (preparation.plain_folds, preparation.stratified_folds):
        test_df = assign_folds(spark, small_data).join(
            split_df.where("split_name = 'test'"), "record_id"
        )
        fold_counts = sizes(test_df, "fold")
        assert (
            len(fold_counts) == 5
            and min(fold_counts.values()) > 0.13 * fold_counts.total()
        )
