"""Tests that broadcast, salted and plain lookup joins return the same rows."""

import pytest
from pyspark.sql import DataFrame

from cohortlab.operators.combining import join_lookup
from cohortlab.workspace import Sized, measure
from tests.support import assert_same_rows, physical_plan, collect_rows, table

KEYS = ["hot"] * 200 + [None, None, "rare", "unlisted"]
VALUES = {"hot": 1, None: 2, "rare": 3, "absent": 4}
EXPECTED = [(row_id, key, VALUES.get(key)) for row_id, key in enumerate(KEYS)]


@pytest.fixture
def rows(spark) -> DataFrame:
    return table(spark, enumerate(KEYS), "id int, key string")


@pytest.fixture
def lookup(spark) -> Sized:
    return measure(table(spark, VALUES.items(), "key string, value int"))


def test_handles_skewed_null_and_unmatched_join_keys(rows, lookup, either_size):
    assert_same_rows(
        collect_rows(join_lookup(rows, lookup, ["key"], spread_by="id")), EXPECTED
    )


def test_streaming_join_emits_each_row_once(spark, rows, lookup, either_size, tmp_path):
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "output", "progress")
    )
    rows.write.parquet(input_dir)
    joined_df = join_lookup(
        spark.readStream.schema(rows.schema).parquet(input_dir), lookup, ["key"], "id"
    )
    writer = joined_df.writeStream.trigger(availableNow=True)
    writer.start(output_dir, checkpointLocation=checkpoint_dir).awaitTermination()
    assert_same_rows(collect_rows(spark.read.parquet(output_dir)), EXPECTED)


def test_skips_aggregation_when_join_key_includes_salting_column(spark, rows, at_scale):
    per_row_lookup = measure(
        table(spark, EXPECTED[:-1], "id int, key string, value int")
    )
    joined_df = join_lookup(rows, per_row_lookup, ["id", "key"], spread_by="id")
    assert "Aggregate" not in physical_plan(joined_df)
    assert_same_rows(collect_rows(joined_df), EXPECTED)
