"""Tests for shared storage and DataFrame size checks."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from cohortlab import workspace
from cohortlab.sources.tables import write_table
from cohortlab.workspace import setting


def cluster(checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = cluster("hdfs:///shared")
    workspace.shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster(None))


def test_new_folders_are_distinct_and_on_shared_storage(spark):
    first_dir, second_dir = (workspace.new_folder(spark, "job") for _ in range(2))
    assert first_dir != second_dir
    assert spark.conf.get(workspace.CHECKPOINT_DIR) in first_dir


def test_size_check_uses_row_and_byte_thresholds(spark):
    assert workspace.measure(spark.range(0)).small
    size = workspace.measure(spark.range(100))
    assert size.n_rows == 100 and size.small
    with setting(spark, workspace.TASK_ROWS, "99"):
        assert not size.small
    long_strings_df = spark.range(40).select(
        F.repeat(F.col("id").cast("string"), 1 << 20).alias("a.b")
    )
    assert not workspace.measure(long_strings_df).small


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(
        spark, spark.range(3).count, spark.range(5).count
    ) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_write_table_replaces_and_archives_existing_output(spark, tmp_path):
    (tmp_path / "totals").mkdir()
    (tmp_path / "totals" / "notes.txt").write_text("kept by someone else")
    write_table(spark.range(5), str(tmp_path), "totals")
    assert write_table(spark.range(3), str(tmp_path), "totals").count() == 3
    assert len(list(tmp_path.glob("_replaced/*/totals"))) == 2
    assert len(list(tmp_path.glob("_replaced/*/totals/notes.txt"))) == 1


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path), "totals")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_table(spark.range(1).selectExpr("1 / id AS id"), str(tmp_path), "totals")
    assert spark.read.parquet(str(tmp_path / "totals")).count() == 5


def test_byte_size_includes_nested_values(spark):
    nested_df = spark.range(10).selectExpr(
        "array(struct(space(1000))) a", "map(1, space(500)) b"
    )
    assert 15_000 < workspace.measure(nested_df).n_bytes < 17_000
