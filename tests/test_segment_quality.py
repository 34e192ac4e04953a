"""Check that segment quality metrics use codegen-friendly expressions over materialised columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.models.scaling import Scaler
from cohortlab.models.segments import Segmenter
from cohortlab.operators import cluster_quality
from tests.support import physical_plan, collect_rows, table


@pytest.mark.parametrize(
    ("length", "is_written_out"), [(1, True), (7, True), (64, False)]
)
def test_squared_distance_unrolls_short_vectors_and_matches_zip_with(
    spark, length, is_written_out
):
    pairs = np.random.default_rng(0).normal(size=(20, 2, length)).tolist()
    df = table(spark, pairs, "a array<double>, b array<double>")
    a = F.col("a")
    b = F.col("b")
    distances_df = df.select(cluster_quality.squared_distance(a, b, length))
    assert ("zip_with" not in physical_plan(distances_df)) == is_written_out
    assert collect_rows(distances_df) == collect_rows(
        df.select(cluster_quality.squared_distance(a, b))
    )


def test_segment_size_scan_reads_only_label_column(spark, monkeypatch):
    monkeypatch.setattr(cluster_quality, "sampled_quality", lambda df, _: df)
    segmenter = Segmenter(Scaler(["x"], [10.0], [2.0]), [[1.0], [-1.0]])
    points_df = segmenter.quality(
        table(spark, [(1, 4.0), (2, 12.0)], "key int, x double"), "key"
    )
    assert sorted(collect_rows(points_df)) == [(1, [-3.0], 1), (2, [1.0], 0)]
    assert "ReadSchema: struct<label:int>" in physical_plan(points_df.select("label"))
